"""Test that a staging context cleans up only the files it staged."""

from concurrent.futures import ThreadPoolExecutor

from templatelens.session import run_concurrently, stage, staging
from templatelens.sources import files


def test_staging_removes_own_files_and_preserves_other_threads_files(spark):
    def create_staged_file():
        return stage(spark.range(1)).inputFiles()[0]

    with staging(spark):
        outer_file = create_staged_file()
        with staging(spark), ThreadPoolExecutor() as pool:
            inner_files = run_concurrently(
                spark, create_staged_file, create_staged_file
            )
            other_thread_file = pool.submit(create_staged_file).result()
        assert [files.exists(spark, file) for file in (outer_file, *inner_files)] == [
            True,
            False,
            False,
        ]
    assert [files.exists(spark, file) for file in (outer_file, other_thread_file)] == [
        False,
        True,
    ]
