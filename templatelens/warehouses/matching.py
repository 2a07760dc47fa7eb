"""Match tables that were renamed during the migration."""

from fractions import Fraction
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from templatelens.functions.sql import let, literal, alias_expressions
from templatelens.functions.text import fold, fold_columns
from templatelens.operators.joins import Lookup
from templatelens.operators.similarity import jaccard_similarity_join
from templatelens.session import stage
from templatelens.sources.store import Store

RENAME_THRESHOLD = Fraction(3, 5)

# Hold out every fifth review to evaluate the model on unseen pairs.
_HOLDOUT_MODULUS = 5
_REGULARIZATION = 0.001

_LEFT_TABLE_COLUMNS = {"left_schema": "table_schema", "left_name": "table_name"}
_RIGHT_TABLE_COLUMNS = {
    "right_catalog": "table_catalog",
    "right_schema": "table_schema",
    "right_name": "table_name",
}

_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def find_rename_candidates(
    left_columns: DataFrame, right_columns: DataFrame
) -> DataFrame:
    """Pair tables with no name match on the other side by Jaccard similarity of their columns."""

    def get_unmatched_tables(
        columns: DataFrame, key_mapping: dict[str, str], other_columns: DataFrame
    ) -> DataFrame:
        name_column = list(key_mapping)[-1]
        other_names = other_columns.selectExpr(
            f"{fold('table_name')} AS {name_column}"
        ).distinct()
        return _collect_column_sets(columns, key_mapping, "items").join(
            other_names, name_column, "left_anti"
        )

    return jaccard_similarity_join(
        get_unmatched_tables(left_columns, _LEFT_TABLE_COLUMNS, right_columns),
        get_unmatched_tables(right_columns, _RIGHT_TABLE_COLUMNS, left_columns),
        RENAME_THRESHOLD,
    ).selectExpr(
        *_LEFT_TABLE_COLUMNS,
        *_RIGHT_TABLE_COLUMNS,
        *alias_expressions(
            shared_columns="shared", all_columns="total", similarity="shared / total"
        ),
    )


def train_match_model(
    reviews: DataFrame, left_columns: DataFrame, right_columns: DataFrame, store: Store
) -> DataFrame:
    """Train a table-matching classifier on the labels in ``reviews``, and score all pairs.

    The model is a logistic regression on name and column similarity features. Its weights are
    stored as ``match_model`` for :func:`score_pairs`, and its metrics on the holdout set as
    ``match_quality``.
    """
    split_expr = f"""CASE
        WHEN is_same IS NULL THEN 'unreviewed'
        WHEN review_id % {_HOLDOUT_MODULUS} = 0 THEN 'test'
        ELSE 'train' END"""
    examples = stage(
        _with_features(reviews, left_columns, right_columns).selectExpr(
            "review_id",
            "is_same",
            *alias_expressions(data_split=split_expr),
            *_feature_exprs(),
        )
    )
    weights = _fit_weights(examples.filter("data_split = 'train'"))
    weight_columns = [
        F.lit(weight).alias(feature) for feature, weight in weights.items()
    ]
    store.publish(
        "match_model", store.spark.range(1, numPartitions=1).select(*weight_columns)
    )
    predictions = _with_scores(examples, weights)
    store.publish(
        "match_quality", _evaluate_model(predictions.filter("data_split = 'test'"))
    )
    return predictions.select("review_id", "data_split", "score", "predicted_same")


def score_pairs(
    pairs: DataFrame, left_columns: DataFrame, right_columns: DataFrame, store: Store
) -> DataFrame:
    """Add ``score`` and ``predicted_same`` to new pairs, using the model in ``store``."""
    weights = store.table("match_model").read().first().asDict()
    predictions = _with_scores(
        _with_features(pairs, left_columns, right_columns), weights
    )
    return predictions.select(*pairs.columns, "score", "predicted_same")


def _collect_column_sets(
    columns: DataFrame, key_mapping: dict[str, str], alias: str
) -> DataFrame:
    key_exprs = alias_expressions(
        **{key: fold(column) for key, column in key_mapping.items()}
    )
    return columns.groupBy(*map(F.expr, key_exprs)).agg(
        F.expr(f"collect_set({fold('column_name')})").alias(alias)
    )


def _feature_exprs() -> dict[str, str]:
    def intersection_size(suffix: str) -> str:
        return f"size(array_intersect(left_{suffix}, right_{suffix}))"

    def jaccard_similarity(suffix: str) -> str:
        return f"try_divide({intersection_size(suffix)}, size(array_union(left_{suffix}, right_{suffix})))"

    def overlap_coefficient(suffix: str) -> str:
        return f"try_divide({intersection_size(suffix)}, least(size(left_{suffix}), size(right_{suffix})))"

    columns_unknown = "left_columns IS NULL OR right_columns IS NULL"
    return {
        "same_name": "left_name = right_name",
        "same_schema": "left_schema = right_schema",
        "name_likeness": jaccard_similarity("trigrams"),
        "name_containment": overlap_coefficient("trigrams"),
        "column_likeness": f"IF({columns_unknown}, 0, {jaccard_similarity('columns')})",
        "column_containment": f"IF({columns_unknown}, 0, {overlap_coefficient('columns')})",
        "columns_unknown": columns_unknown,
        "name_containment_alone": f"IF({columns_unknown}, {overlap_coefficient('trigrams')}, 0)",
    }


def _trigrams(name: str) -> str:
    start_positions = "sequence(1, greatest(length(letters) - 2, 1))"
    return let(
        "letters",
        f"regexp_replace({name}, {literal(_NOT_ALPHANUMERIC)}, '')",
        f"array_distinct(transform({start_positions}, i -> substr(letters, i, 3)))",
    )


def _with_features(
    pairs: DataFrame, left_columns: DataFrame, right_columns: DataFrame
) -> DataFrame:
    key_columns = [*_LEFT_TABLE_COLUMNS, *_RIGHT_TABLE_COLUMNS]
    spread_by = f"struct({', '.join(pairs.columns)})"
    pairs = pairs.selectExpr(
        *(c for c in pairs.columns if c not in key_columns), *fold_columns(*key_columns)
    )
    for side, key_mapping, columns in (
        ("left", _LEFT_TABLE_COLUMNS, left_columns),
        ("right", _RIGHT_TABLE_COLUMNS, right_columns),
    ):
        column_sets = _collect_column_sets(columns, key_mapping, f"{side}_columns")
        pairs = Lookup(column_sets, list(key_mapping)).join(
            pairs, "left", spread_by=spread_by
        )
    features = {
        name: f"coalesce(double({expr}), 0)" for name, expr in _feature_exprs().items()
    }
    return pairs.selectExpr(
        "*",
        *alias_expressions(
            left_trigrams=_trigrams("left_name"), right_trigrams=_trigrams("right_name")
        ),
    ).selectExpr("*", *alias_expressions(**features))


def _fit_weights(examples: DataFrame) -> dict[str, float]:
    features = list(_feature_exprs())
    positive_count, negative_count = examples.selectExpr(
        "count_if(is_same)", "count_if(NOT is_same)"
    ).first()
    if not (positive_count and negative_count):
        # Training needs both classes, so fall back to the smoothed match rate for every pair.
        return {
            "intercept": log((positive_count + 1) / (negative_count + 1)),
            **dict.fromkeys(features, 0.0),
        }
    labelled = examples.selectExpr(*features, "double(is_same) AS label")
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(regParam=_REGULARIZATION).fit(vectors)
    weights = {"intercept": model.intercept, **dict(zip(features, model.coefficients))}
    # Round off floating-point noise from the task summation order so that scores are reproducible.
    return {name: round(float(weight), 4) for name, weight in weights.items()}


def _with_scores(examples: DataFrame, weights: dict[str, float]) -> DataFrame:
    terms = (f"{weights[feature]}D * {feature}" for feature in _feature_exprs())
    score = f"1 / (1 + exp(-({weights['intercept']}D + {' + '.join(terms)})))"
    return examples.selectExpr(
        "*", *alias_expressions(score=score, predicted_same=f"{score} >= 0.5")
    )


def _evaluate_model(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC, binning scores to four decimals for the AUC."""
    count_exprs = alias_expressions(
        same="count_if(is_same)",
        different="count_if(NOT is_same)",
        correct="count_if(is_same = predicted_same)",
    )
    mann_whitney_u = """aggregate(
        sort_array(collect_list(struct(bin, same, different))),
        named_struct('lower', 0D, 'pairs', 0D),
        (so_far, b) -> named_struct(
            'lower', so_far.lower + b.different,
            'pairs', so_far.pairs + b.same * (so_far.lower + b.different / 2))).pairs"""
    metric_exprs = alias_expressions(
        test_rows="coalesce(sum(same + different), 0)",
        accuracy="try_divide(sum(correct), sum(same + different))",
        area_under_roc=f"try_divide({mann_whitney_u}, double(sum(same)) * sum(different))",
    )
    return (
        predictions.groupBy(F.round("score", 4).alias("bin"))
        .agg(*map(F.expr, count_exprs))
        .agg(*map(F.expr, metric_exprs))
    )
