"""Brute-force reference models of the cross-warehouse row jobs that cannot be expressed in SQL."""

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

from tests.models.values import fold, group_by


def values_of(row):
    """Map each column that has a cell in the row to its normalized value."""
    values = {}
    for cell in [*(row["date_cells"] or ()), *(row["text_cells"] or ())]:
        if cell and cell["column_name"] is not None:
            value = cell["cell_value"]
            if isinstance(value, datetime):
                half_ms = timedelta(microseconds=500)
                value = (min(value, datetime.max - half_ms) + half_ms).isoformat(
                    " ", "milliseconds"
                )
            values.setdefault(fold(cell["column_name"]), fold(value))
    return values


def find_shared_tables(left_rows, right_rows):
    sides = (left_rows, right_rows)
    left, right = (
        group_by(rows, lambda row: fold(row["table_name"])) for rows in sides
    )
    return [(name, (left[name], right[name])) for name in left.keys() & right.keys()]


def differing_ranges(left_rows, right_rows, widths):
    for table, sides in find_shared_tables(left_rows, right_rows):
        shared_cols = set.intersection(
            *({c for row in rows for c in values_of(row)} for rows in sides)
        )
        keyed_sides = [
            {
                row["row_key"]: [values_of(row).get(column) for column in shared_cols]
                for row in sorted(rows, key=lambda row: row["row_id"])
            }
            for rows in sides
        ]
        for width in widths:
            left, right = (
                group_by(
                    side.items(),
                    lambda item: None if item[0] is None else item[0] // width,
                )
                for side in keyed_sides
            )
            for bucket in left.keys() | right.keys():
                left_range = dict(left.get(bucket, ()))
                right_range = dict(right.get(bucket, ()))
                if left_range != right_range:
                    yield table, width, bucket, len(left_range), len(right_range)


def minimal_keys(rows, columns):
    def count_distinct(names):
        return len({tuple(row.get(name) for name in names) for row in rows})

    keys, n_distinct = [], count_distinct(columns)
    for size in range(1, len(columns) + 1):
        for names in combinations(sorted(columns), size):
            if (
                not any(set(key) <= set(names) for key in keys)
                and count_distinct(names) == n_distinct
            ):
                keys.append(names)
    return keys, n_distinct


def table_keys(side, all_rows):
    names = ("table_catalog", "table_schema", "table_name")
    for table, rows in group_by(
        all_rows, lambda row: tuple(fold(row.get(n)) for n in names)
    ).items():
        values = list(map(values_of, rows))
        keys, n_distinct = minimal_keys(values, set().union(*values))
        yield from (
            (side, *table, ", ".join(key), len(key), len(rows), n_distinct)
            for key in keys
        )


def find_best_matching(weights, left_cols, right_cols):
    """Return (weight, matching) with maximum weight. Ties follow input order, unmatched last."""
    if not left_cols:
        return 0, {}
    candidates = []
    for match in [
        *(right for right in right_cols if (left_cols[0], right) in weights),
        None,
    ]:
        total, rest = find_best_matching(
            weights, left_cols[1:], [r for r in right_cols if r != match]
        )
        candidates.append(
            (
                total + weights.get((left_cols[0], match), 0),
                {left_cols[0]: match} | rest,
            )
        )
    return max(candidates, key=lambda candidate: candidate[0])


def renamed_date_columns(left_rows, right_rows):
    def group_days_by_column(rows):
        cells = (cell for row in rows for cell in row["date_cells"] or ())
        cells = [cell for cell in cells if cell and cell["column_name"] is not None]
        return {
            name: [
                cell["cell_value"].date() for cell in column_cells if cell["cell_value"]
            ]
            for name, column_cells in group_by(
                cells, lambda cell: fold(cell["column_name"])
            ).items()
        }

    def ecdf(days, cutoff):
        return Fraction(sum(day <= cutoff for day in days), len(days))

    for table, sides in find_shared_tables(left_rows, right_rows):
        left, right = map(group_days_by_column, sides)
        left_cols = sorted(name for name in left if left[name] and name not in right)
        right_cols = sorted(name for name in right if right[name] and name not in left)
        ks_distances = {
            (a, b): max(
                abs(ecdf(left[a], d) - ecdf(right[b], d)) for d in {*left[a], *right[b]}
            )
            for a in left_cols
            for b in right_cols
        }
        weights = {
            pair: Fraction(1, 2) - dist
            for pair, dist in ks_distances.items()
            if dist < 0.5
        }
        matching = find_best_matching(weights, left_cols, right_cols)[1]
        for a, b in matching.items():
            match_stats = (
                (None, None)
                if b is None
                else (len(right[b]), float(ks_distances[a, b]))
            )
            yield table, a, b, len(left[a]), *match_stats
        for b in set(right_cols) - set(matching.values()):
            yield table, None, b, None, len(right[b]), None
