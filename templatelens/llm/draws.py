"""Deterministic random numbers from a seed and an id, stable across task retries and reruns."""

from templatelens.functions.sql import let


def random_draws(seed: int, row_id: str, count: int) -> str:
    """Return SQL for an array of up to eight uint32 values from the SHA-256 of ``<seed>:<id>``.

    A null id is treated as an empty string.
    """
    digest = f"sha2(concat('{seed:d}:', coalesce(string({row_id}), '')), 256)"
    draws = (
        f"bigint(conv(substr(_digest, {8 * i + 1}, 8), 16, 10))" for i in range(count)
    )
    return let("_digest", digest, f"array({', '.join(draws)})")
