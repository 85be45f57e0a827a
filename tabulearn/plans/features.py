"""Jobs that profile the flower data and prepare its features and labels for model training."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.functions.vectors import norm, normalize
from tabulearn.operators.examples import (
    FLOWER_FEATURES,
    SEPAL_FEATURES,
    select_valid_flowers,
    select_sepal_points,
    with_zero_based_label,
)
from tabulearn.operators.features import (
    SparseElementExtractor,
    Standardizer,
    make_vector_assembler,
    make_bucketizer,
    make_one_hot_encoder,
)
from tabulearn.operators.labels import apply_label_index, fit_label_index
from tabulearn.operators.statistics import describe, quantile_cuts
from tabulearn.plans.vectors import DENSE_FLOWERS_SQL
from tabulearn.sources.tables import read_flowers

SEPAL_SCALED = ("length_scaled", "width_scaled")
SEPAL_BUCKETS = ("length_bucket", "width_bucket")
SEPAL_INDICATORS = ("length_indicators", "width_indicators")


def build_bucket_pipeline() -> PipelineModel:
    """Build a pipeline that bucketizes both sepal features into the ``assembled`` vector."""
    return PipelineModel(
        [
            make_bucketizer(SEPAL_FEATURES, SEPAL_BUCKETS),
            make_vector_assembler(SEPAL_BUCKETS, "assembled"),
        ]
    )


def build_one_hot_pipeline() -> Pipeline:
    """Build a pipeline that one-hot encodes the bucketized sepal features into ``assembled``."""
    return Pipeline(
        stages=[
            make_bucketizer(SEPAL_FEATURES, SEPAL_BUCKETS),
            make_one_hot_encoder(SEPAL_BUCKETS, SEPAL_INDICATORS),
            make_vector_assembler(SEPAL_INDICATORS, "assembled"),
        ]
    )


def build_scaled_one_hot_pipeline() -> Pipeline:
    """Build a pipeline from raw rows to standardised sepal features and their one-hot buckets."""
    return Pipeline(
        stages=[
            SparseElementExtractor(outputCols=SEPAL_FEATURES),
            Standardizer(inputCols=SEPAL_FEATURES, outputCols=SEPAL_SCALED),
            make_bucketizer(SEPAL_SCALED, SEPAL_BUCKETS),
            make_one_hot_encoder(SEPAL_BUCKETS, SEPAL_INDICATORS),
            make_vector_assembler([*SEPAL_SCALED, *SEPAL_INDICATORS], "assembled"),
        ]
    )


def describe_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the label and both sepal features."""
    points = with_zero_based_label(select_sepal_points(read_flowers(spark, data_dir)))
    return describe(points, ["label", *SEPAL_FEATURES])


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flowers in each class, ordered by label."""
    by_label = with_zero_based_label(read_flowers(spark, data_dir)).groupBy("label")
    return by_label.agg(F.count("*").alias("row_count")).orderBy("label")


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each feature, as used by decision trees."""
    return quantile_cuts(
        select_valid_flowers(read_flowers(spark, data_dir)), FLOWER_FEATURES, bins
    )


def standard_scale(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Standardise the sepal features to mean 0 and standard deviation 1.

    Artifact: the fitted ``scaler``, a ``StandardizerModel``.
    """
    points = select_sepal_points(read_flowers(spark, data_dir))
    scaler = Standardizer(inputCols=SEPAL_FEATURES, outputCols=SEPAL_SCALED).fit(points)
    if artifact_dir:
        save_artifacts(artifact_dir, scaler=scaler)
    return scaler.transform(points).select("flower_id", *SEPAL_SCALED)


def normalize_rows(spark: SparkSession, data_dir: str, p: float = 2.0) -> DataFrame:
    """Scale each flower's sepal vector to unit p-norm, and report its norm before and after."""
    vector = F.array(*SEPAL_FEATURES)
    scaled = select_sepal_points(read_flowers(spark, data_dir)).withColumn(
        "unit", normalize(vector, p)
    )
    return scaled.select(
        "flower_id",
        F.col("unit")[0].alias("length_unit"),
        F.col("unit")[1].alias("width_unit"),
        norm(vector, p).alias("norm_before"),
        norm(F.col("unit"), p).alias("norm_after"),
    )


def bucket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each sepal feature into four buckets; infinite values go to the outermost buckets."""
    flowers = read_flowers(spark, data_dir)
    extracted = SparseElementExtractor(outputCols=SEPAL_FEATURES).transform(flowers)
    bucketed = build_bucket_pipeline().transform(
        extracted.dropna(subset=SEPAL_FEATURES)
    )
    bucket_cols = [F.col(name).cast("int") for name in SEPAL_BUCKETS]
    return _with_feature_list(bucketed).select("flower_id", *bucket_cols, "features")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the bucketized sepal features, with three indicators per feature."""
    points = select_sepal_points(read_flowers(spark, data_dir))
    encoded = build_one_hot_pipeline().fit(points).transform(points)
    return _with_feature_list(encoded).select("flower_id", "features")


def fit_then_apply_features(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit scaling, bucketing and encoding on labelled rows, then transform the unlabelled rows.

    Artifact: ``chain``, the fitted ``PipelineModel``.
    """
    points = select_sepal_points(read_flowers(spark, data_dir))
    pipeline = build_scaled_one_hot_pipeline().fit(
        points.filter(F.col("label").isNotNull())
    )
    if artifact_dir:
        save_artifacts(artifact_dir, chain=pipeline)
    encoded = pipeline.transform(points.filter(F.col("label").isNull()))
    return _with_feature_list(encoded).select("flower_id", *SEPAL_SCALED, "features")


def polynomial_expand(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Expand each flower's four features into all monomials up to the given degree."""
    expansion = PolynomialExpansion(
        degree=degree, inputCol="measures", outputCol="expanded"
    )
    pipeline = PipelineModel(
        [make_vector_assembler(FLOWER_FEATURES, "measures"), expansion]
    )
    expanded = pipeline.transform(select_valid_flowers(read_flowers(spark, data_dir)))
    return expanded.select(
        "flower_id", vector_to_array(F.col("expanded")).alias("poly_features")
    )


def index_labels(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Index the labels by frequency, storing the ordered label list as column metadata.

    Artifact: ``numbering``, the fitted label index table used by ``apply_label_index``.
    """
    labels = read_flowers(spark, data_dir).select("flower_id", "label")
    label_index = fit_label_index(labels)
    if artifact_dir:
        save_artifacts(artifact_dir, numbering=label_index)
    return apply_label_index(label_index, labels)


def _with_feature_list(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("features", vector_to_array(F.col("assembled")))


# DuckDB reference queries that the tests use to verify the job results.

SEPAL_POINTS_SQL = f"""
SELECT flower_id, label, x[1] AS length, x[2] AS width
FROM ({DENSE_FLOWERS_SQL}) WHERE isfinite(x[1]) AND isfinite(x[2])
"""

MEASURED_FLOWERS_SQL = f"""
SELECT flower_id, label, x[1] AS a, x[2] AS b, x[3] AS c, x[4] AS d
FROM ({DENSE_FLOWERS_SQL})
WHERE len(x) = 4 AND list_bool_and([isfinite(value) FOR value IN x])
"""

FLOWER_SUMMARY_SQL = f"""
WITH points AS ({SEPAL_POINTS_SQL}),
stacked AS (
    SELECT 'label' AS column_name, label - 1 AS value FROM points WHERE isfinite(label)
    UNION ALL SELECT 'sepal_length', length FROM points
    UNION ALL SELECT 'sepal_width', width FROM points
    UNION ALL SELECT unnest(['label', 'sepal_length', 'sepal_width']), NULL
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM stacked GROUP BY column_name
"""

CLASS_COUNTS_SQL = (
    "SELECT label - 1 AS label, count(*) AS row_count FROM flowers GROUP BY 1"
)

STANDARD_SCALE_SQL = f"""
SELECT flower_id,
       coalesce((length - avg(length) OVER ()) / nullif(stddev_samp(length) OVER (), 0), 0)
           AS length_scaled,
       coalesce((width - avg(width) OVER ()) / nullif(stddev_samp(width) OVER (), 0), 0)
           AS width_scaled
FROM ({SEPAL_POINTS_SQL})
"""

UNIT_VECTORS_SQL = f"""
SELECT flower_id, coalesce(length / nullif(norm, 0), 0) AS length_unit,
       coalesce(width / nullif(norm, 0), 0) AS width_unit, norm AS norm_before,
       sqrt(length_unit ** 2 + width_unit ** 2) AS norm_after
FROM (SELECT *, sqrt(length ** 2 + width ** 2) AS norm FROM ({SEPAL_POINTS_SQL}))
"""

SEPAL_BUCKETS_SQL = f"""
SELECT flower_id,
       (x[1] >= -0.5)::INT + (x[1] >= 0)::INT + (x[1] >= 0.5)::INT AS length_bucket,
       (x[2] >= -0.5)::INT + (x[2] >= 0)::INT + (x[2] >= 0.5)::INT AS width_bucket,
       [length_bucket, width_bucket]::DOUBLE[] AS features
FROM ({DENSE_FLOWERS_SQL}) WHERE NOT isnan(x[1]) AND NOT isnan(x[2])
"""

SEPAL_INDICATORS_SQL = f"""
SELECT flower_id,
       [length < -0.5, length >= -0.5 AND length < 0, length >= 0 AND length < 0.5,
        width < -0.5, width >= -0.5 AND width < 0, width >= 0 AND width < 0.5]::DOUBLE[] AS features
FROM ({SEPAL_POINTS_SQL})
"""

UNLABELLED_FEATURES_SQL = f"""
WITH points AS ({SEPAL_POINTS_SQL}),
labelled AS (SELECT * FROM points WHERE label IS NOT NULL),
scaled AS (
    SELECT flower_id,
           coalesce((length - (SELECT avg(length) FROM labelled))
                    / (SELECT nullif(stddev_samp(length), 0) FROM labelled), 0) AS l,
           coalesce((width - (SELECT avg(width) FROM labelled))
                    / (SELECT nullif(stddev_samp(width), 0) FROM labelled), 0) AS w
    FROM points WHERE label IS NULL
)
SELECT flower_id, l AS length_scaled, w AS width_scaled,
       [l, w] || [l < -0.5, l >= -0.5 AND l < 0, l >= 0 AND l < 0.5,
                  w < -0.5, w >= -0.5 AND w < 0, w >= 0 AND w < 0.5]::DOUBLE[] AS features
FROM scaled
"""

MONOMIALS_SQL = f"""
SELECT flower_id,
       [a, a * a, b, a * b, b * b, c, a * c, b * c, c * c, d, a * d, b * d, c * d, d * d]
           AS poly_features
FROM ({MEASURED_FLOWERS_SQL})
"""

LABEL_INDEX_SQL = """
WITH numbering AS (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::INT AS number
    FROM flowers WHERE isfinite(label) GROUP BY label
)
SELECT flower_id, label, number AS label_index FROM flowers LEFT JOIN numbering USING (label)
"""
