"""Category encoding, feature vectors, k-means, silhouette, the keyed split and the forest.

All fitting runs in MLlib. Encoders see one pass over the data (one multi-column
`StringIndexer`), k-means and the forest read a checkpointed table so repeated passes do not
recompute the cleaning, and scoring is a projection with the fitted model.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortkb.config import CATEGORICAL_COLUMNS, LABEL_COLUMN, LABEL_SOURCE, ModelConfig
from cohortkb.functions.columns import md5_unit_interval


def index_categories(
    df: DataFrame, cols: Iterable[str] = CATEGORICAL_COLUMNS, label: str | None = LABEL_SOURCE
) -> tuple[DataFrame, StringIndexerModel | None, list[str]]:
    """Encode every present listed column, and the label, by descending frequency.

    Values are treated as text (a boolean column is cast first); the most frequent value gets
    0.0 and ties go to the smaller string in code-point order. Returns the encoded frame, the
    fitted model and the names of the index columns. The label's index is `label_progression`.
    """
    inputs = [c for c in cols if c in df.columns]
    if label is not None and label in df.columns:
        inputs.append(label)
    if not inputs:
        return df, None, []
    outputs = [LABEL_COLUMN if c == label else f"{c}_index" for c in inputs]
    as_text = {c: F.col(c).cast("string") for c in inputs if not isinstance(df.schema[c].dataType, StringType)}
    staged = df.withColumns({f"__str_{c}": F.col(c).cast("string") for c in as_text}) if as_text else df
    in_cols = [f"__str_{c}" if c in as_text else c for c in inputs]
    indexer = StringIndexer(
        inputCols=in_cols, outputCols=outputs, stringOrderType="frequencyDesc", handleInvalid="error"
    )
    model = indexer.fit(staged)
    out = model.transform(staged).drop(*[f"__str_{c}" for c in as_text])
    return out, model, outputs


def index_typed_categories(
    df: DataFrame, cols: Iterable[str] = CATEGORICAL_COLUMNS, label: str = LABEL_SOURCE
) -> tuple[DataFrame, StringIndexerModel | None, list[str]]:
    """Encode only the string columns; a non-string label is copied as a double.

    A non-string categorical column gets no index and so leaves the features.
    """
    strings = [c for c in cols if c in df.columns and isinstance(df.schema[c].dataType, StringType)]
    label_is_text = label in df.columns and isinstance(df.schema[label].dataType, StringType)
    out, model, outputs = index_categories(df, strings, label if label_is_text else None)
    if label in df.columns and not label_is_text:
        out = out.withColumn(LABEL_COLUMN, F.col(label).cast("double"))
        outputs = outputs + [LABEL_COLUMN]
    return out, model, outputs


def category_codes(
    df: DataFrame, cols: Iterable[str] = CATEGORICAL_COLUMNS, label: str = LABEL_SOURCE
) -> DataFrame:
    """The code table behind the indexes: (column_name, value, n, code).

    Counts per (column, value) are combined map-side; the ranking window then sees one row
    per distinct value, never the case rows themselves.
    """
    named = [(c, c) for c in cols if c in df.columns]
    if label in df.columns:
        named.append((LABEL_COLUMN, label))
    cells = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(c).cast("string").alias("value")) for n, c in named])
    )
    counts = (
        df.select(cells.alias("cell"))
        .select("cell.*")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("code", (F.row_number().over(rank) - 1).cast("double"))


def assemble_features(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = (), output: str = "features"
) -> tuple[DataFrame, list[str]]:
    """Pack numeric columns, in list order and unscaled, into a vector column.

    Required columns must exist; optional ones are used when present. Returns the frame and
    the list of columns used. Missing values raise, as the assembler does.
    """
    for c in required:
        if c not in df.columns:
            raise ValueError(f"required feature column '{c}' is absent")
    used = list(required) + [c for c in optional if c in df.columns]
    assembler = VectorAssembler(inputCols=used, outputCol=output, handleInvalid="error")
    return assembler.transform(df), used


def cluster_kmeans(
    df: DataFrame, features: str = "features_cluster", k: int = 3, seed: int = 1, max_iter: int = 100,
    output: str = "cluster_id",
) -> tuple[DataFrame, KMeansModel, list[list[float]]]:
    """Fit k-means (k-means|| initialisation, Euclidean) and tag each row with its cluster.

    Clusters are renumbered by their centre in ascending order, so the numbering does not
    depend on the initialisation. Returns the tagged frame, the model and the centres in the
    new numbering.
    """
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol=features, predictionCol="__raw_cluster").fit(df)
    centres = sorted(list(map(float, c)) for c in model.clusterCenters())
    return tag_clusters(df, model, output), model, centres


def tag_clusters(df: DataFrame, model: KMeansModel, output: str = "cluster_id") -> DataFrame:
    """Tag each row with its cluster, numbered by the clusters' centres in ascending order."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    mapping = F.array(*[F.lit(order.index(i)) for i in range(len(centres))])
    raw = model.getPredictionCol()
    return model.transform(df).withColumn(output, F.element_at(mapping, F.col(raw) + 1).cast("int")).drop(raw)


def silhouette_score(df: DataFrame, features: str = "features_cluster", cluster: str = "cluster_id") -> float:
    """Mean silhouette under squared Euclidean distance (closed form, one pass over the data).

    Raises when fewer than two clusters occur.
    """
    n_clusters = df.select(cluster).distinct().limit(2).count()
    if n_clusters < 2:
        raise ValueError("silhouette needs at least two clusters")
    evaluator = ClusteringEvaluator(
        featuresCol=features, predictionCol=cluster, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(df.withColumn(cluster, F.col(cluster).cast("double"))))


def split_flag(key: str = "caseid", train_fraction: float = 0.8, seed: int = 42) -> F.Column:
    """'train' when md5("<seed>:<key>") read as a fraction of 2^32 is below the fraction."""
    u = md5_unit_interval(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def split_train_test(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42, key: str | None = "caseid"
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test sets of approximately the given proportions.

    With a key the split is a hash threshold and does not depend on partitioning; without
    one it is `randomSplit`.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    fraction = weights[0] / (weights[0] + weights[1])
    flagged = df.withColumn("__split", split_flag(key, fraction, seed))
    return (
        flagged.filter(F.col("__split") == "train").drop("__split"),
        flagged.filter(F.col("__split") == "test").drop("__split"),
    )


def max_category_bins(df: DataFrame, index_cols: Iterable[str]) -> int:
    """Bins the forest needs: at least 32, else the largest number of codes of an index column."""
    cols = [c for c in index_cols if c in df.columns]
    if not cols:
        return 32
    row = df.agg(*[F.max(c).alias(c) for c in cols]).first()
    largest = max(int(row[c]) + 1 for c in cols if row[c] is not None) if row else 0
    return max(32, largest)


def train_forest(
    train: DataFrame,
    features: str = "features_class",
    label: str = LABEL_COLUMN,
    config: ModelConfig = ModelConfig(),
    max_bins: int = 32,
) -> RandomForestClassificationModel:
    """Fit the multiclass forest (Gini impurity, bootstrap, automatic feature subsets)."""
    forest = RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=config.num_trees,
        maxDepth=config.max_depth,
        seed=config.forest_seed,
        maxBins=max_bins,
    )
    return forest.fit(train)


def score_rows(df: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Append votes (`rawPrediction`), class shares (`probability`) and the class (`prediction`)."""
    return model.transform(df)


def decode_labels(df: DataFrame, labels: Sequence[str], code: str, output: str) -> DataFrame:
    """Read a numeric code back as its category text."""
    table = F.array(*[F.lit(v) for v in labels])
    return df.withColumn(output, F.element_at(table, F.col(code).cast("int") + 1))


def scores_as_arrays(df: DataFrame, cols: Iterable[str] = ("rawPrediction", "probability")) -> DataFrame:
    """Vector columns as array<double>."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in cols if c in df.columns})


def accuracy_by(df: DataFrame, by: str | None, label: str = LABEL_COLUMN, prediction: str = "predicted_risk_group") -> DataFrame:
    """Share of rows whose prediction equals the label, overall or per value of `by`."""
    hit = F.when(F.col(prediction) == F.col(label), 1.0).otherwise(0.0)
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy")]
    return df.agg(*aggs) if by is None else df.groupBy(by).agg(*aggs)
