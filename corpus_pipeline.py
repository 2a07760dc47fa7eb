"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains
the ``labels`` and ``benchmark`` tables. All stages except the last return rows of ``docs`` with
every column unchanged, including any extra columns. No stage truncates long texts, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from templatelens.llm import recipe
from templatelens.llm.decontamination import drop_contaminated
from templatelens.llm.mixing import mix_sources
from templatelens.llm.quality import drop_low_quality
from templatelens.llm.simhash import drop_near_duplicates
from templatelens.sources.store import Store
from templatelens.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts and those the quality model rejects; keep duplicates."""
    return drop_low_quality(
        docs, recipe.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Null ids sort last, and a hash breaks
    any remaining ties.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item; null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share; upsampled rows keep their id."""
    return mix_sources(docs, recipe.MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each row's location and checksum, including duplicates."""
    return recipe.export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as a table for the next stage to read.

    If ``output_dir`` is omitted, the tables are written to a new shared directory. Pass the
    ``output_dir`` of an interrupted run to resume after its last completed stage.
    """
    store = Store(spark, output_dir)
    docs = recipe.load_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        table = store.table(name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage_fn(spark, docs, sf_dir))
        )
    return docs
