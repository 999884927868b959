"""Case-table jobs: each takes a session and the folder holding the tables, returns a DataFrame.

Tables are read by name (`<folder>/<name>.parquet`). Jobs that write take a fresh folder
below the session's checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkb.config import CASE_INT_COLUMNS, CLUSTER_FEATURES, MODEL_REQUIRED_COLUMNS, REQUIRED_COLUMNS, ModelConfig
from cohortkb.operators.clean import (
    blank_strings_to_null,
    cast_integers,
    clean_raw_cases,
    conflicting_ids,
    drop_incomplete,
    merge_versions,
    normalize_columns,
    raw_value_issues,
    trusted_values,
    validate_raw_cases,
    write_quarantine,
)
from cohortkb.operators.documents import scalar_metadata
from cohortkb.operators.ml import (
    accuracy_by,
    assemble_features,
    category_codes,
    cluster_kmeans,
    index_categories,
    index_typed_categories,
    silhouette_score,
    split_flag,
)
from cohortkb.operators.stats import profile_table, summary_stats, summary_stats_by
from cohortkb.plans.enrich import enrich_and_write, enrich_cases, scored_with_labels
from cohortkb.plans.scoring import CaseModels, compare_depths
from cohortkb.session import load, new_work_dir, table_path
from cohortkb.sources.tables import read_parquet, write_parquet

MODEL_COLUMNS = REQUIRED_COLUMNS + MODEL_REQUIRED_COLUMNS
INDEX_OUTPUTS = ["sex_index", "gene_index", "onsetsite_index", "familyhistory_index", "label_progression"]


def raw_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cases_raw")


def typed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cases_typed")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cases with every value the models need."""
    return drop_incomplete(typed_cases(spark, data_dir), MODEL_COLUMNS)


# ---------------------------------------------------------------- reading, cleaning, writing


def read_case_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed case table, every part of the folder."""
    return read_parquet(spark, table_path(data_dir, "cases_typed"))


def normalize_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cases with trimmed, lower-cased column names."""
    return normalize_columns(raw_cases(spark, data_dir))


def cast_case_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four number columns of the raw cases as 32-bit integers (unreadable values NULL)."""
    df = cast_integers(normalize_columns(raw_cases(spark, data_dir)))
    return df.select("caseid", *CASE_INT_COLUMNS)


def clean_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cases with clean names, integer number columns and incomplete rows dropped."""
    return clean_raw_cases(raw_cases(spark, data_dir))


def drop_incomplete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed cases that have every value the enrichment requires."""
    return drop_incomplete(typed_cases(spark, data_dir), REQUIRED_COLUMNS)


def quarantine_invalid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw cases; usable rows go to a clean table, the others, with a reason, to quarantine."""
    validated = validate_raw_cases(raw_cases(spark, data_dir)).select(
        "caseid", "ageofonset", "survivalmonths", "motorsymptomsscore", "progressionrate", "sex", "gene",
        "onsetsite", "familyhistory", "reason",
    )
    work = new_work_dir(spark, "quarantine")
    write_quarantine(validated, f"{work}/clean", f"{work}/quarantine")
    clean = spark.read.parquet(f"{work}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{work}/quarantine"))


def build_trusted_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, typed row per case of the raw export, stored beside a table of the disagreements."""
    work = new_work_dir(spark, "trusted")
    merged, conflicts = merge_versions(trusted_values(raw_cases(spark, data_dir)))
    write_parquet(merged, f"{work}/cases")
    write_parquet(conflicts, f"{work}/conflicts")
    return spark.read.parquet(f"{work}/cases")


def write_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed cases to a folder twice; the folder then holds exactly the last write."""
    target = f"{new_work_dir(spark, 'cases')}/table"
    cases = typed_cases(spark, data_dir)
    write_parquet(cases, target)
    write_parquet(cases, target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- profiles and statistics


def profile_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and schema of the typed cases."""
    return profile_table(typed_cases(spark, data_dir))


def case_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case count and onset age and survival figures, exact median."""
    return summary_stats(typed_cases(spark, data_dir))


def approx_case_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case statistics with a quantile-sketch median."""
    return summary_stats(typed_cases(spark, data_dir), approx_median=True)


def case_summary_by_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case statistics per gene value (NULL its own group)."""
    return summary_stats_by(typed_cases(spark, data_dir), "gene")


def raw_case_value_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and distinct values per column of the raw export."""
    return raw_value_issues(raw_cases(spark, data_dir))


def conflicting_case_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case ids the raw export holds with different values, and which columns differ."""
    return conflicting_ids(raw_cases(spark, data_dir))


def scalar_case_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's simple-valued columns as a string map."""
    cases = typed_cases(spark, data_dir)
    return cases.select("caseid", scalar_metadata(cases).alias("metadata"))


# ---------------------------------------------------------------- encoding and models


def index_case_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-rank codes of the categories and label of the cleaned raw cases."""
    cleaned = drop_incomplete(clean_case_table(spark, data_dir), ["onsetsite", "familyhistory"])
    encoded, _, _ = index_categories(cleaned)
    return encoded.select("caseid", *INDEX_OUTPUTS)


def index_typed_case_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-rank codes of the string categories of the typed cases."""
    encoded, _, outputs = index_typed_categories(model_rows(spark, data_dir))
    return encoded.select("caseid", *[c for c in INDEX_OUTPUTS if c in outputs])


def case_feature_arrays(df: DataFrame) -> DataFrame:
    """Clustering and classification vectors, as arrays, of encoded cases with a cluster id."""
    from cohortkb.config import CLASS_FEATURES
    from pyspark.ml.functions import vector_to_array

    encoded, _, _ = index_typed_categories(df)
    with_cluster, _ = assemble_features(encoded, CLUSTER_FEATURES, output="features_cluster")
    optional = [c for c in CLASS_FEATURES if c != "ageofonset"]
    featured, _ = assemble_features(with_cluster, ["ageofonset"], optional, output="features_class")
    return featured.select(
        "caseid",
        vector_to_array("features_cluster").alias("features_cluster"),
        vector_to_array("features_class").alias("features_class"),
    )


def clustered_cases(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    points, _ = assemble_features(model_rows(spark, data_dir), CLUSTER_FEATURES, output="features_cluster")
    clustered, _, _ = cluster_kmeans(points, "features_cluster", k=k, seed=ModelConfig().kmeans_seed)
    return clustered


def cluster_cases_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case tagged with its k-means cluster (k=3, seed 1) on onset age and survival."""
    return clustered_cases(spark, data_dir).select("caseid", "cluster_id")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean onset age and survival per k-means cluster."""
    return clustered_cases(spark, data_dir).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.avg("ageofonset").alias("mean_age"),
        F.avg("survivalmonths").alias("mean_survival"),
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    """Cost and silhouette of k-means fits for each k, to help choose the number of clusters."""
    from cohortkb.session import shared_root

    shared_root(spark)
    points, _ = assemble_features(model_rows(spark, data_dir), CLUSTER_FEATURES, output="features_cluster")
    points = points.select("caseid", "features_cluster").checkpoint(eager=True)

    def fit(k: int) -> tuple:
        clustered, model, _ = cluster_kmeans(points, "features_cluster", k=k, seed=ModelConfig().kmeans_seed)
        return int(k), float(model.summary.trainingCost), silhouette_score(clustered)

    # The fits are independent Spark jobs; submitting them together lets the scheduler fill
    # the cluster instead of running one small fit at a time.
    with ThreadPoolExecutor(max_workers=len(list(ks))) as pool:
        rows = list(pool.map(fit, ks))
    return spark.createDataFrame(rows, "k int, cost double, silhouette double")


def split_cases_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's split by the seeded md5 of its id: about 80 % 'train', 20 % 'test'."""
    return typed_cases(spark, data_dir).select("caseid", split_flag("caseid").alias("split"))


def _typed_enrichment(spark: SparkSession, data_dir: str):
    return enrich_cases(typed_cases(spark, data_dir), typed=True)


def train_progression_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 50-tree, depth-10 forest; one row per feature with its importance."""
    result = _typed_enrichment(spark, data_dir)
    importances = result.forest.featureImportances.toArray().tolist()
    rows = [
        (i, name, float(importances[i]), result.forest.getNumTrees, result.forest.totalNumNodes)
        for i, name in enumerate(result.features_used)
    ]
    return spark.createDataFrame(rows, "position int, feature string, importance double, num_trees int, total_nodes int")


def train_progression_forest_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature contributes to the forest's decisions, and the number of training cases."""
    result = _typed_enrichment(spark, data_dir)
    n_train = result.scored.filter(F.col("split") == "train").count()
    shares = result.forest.featureImportances.toArray().tolist()
    rows = [(i, name, float(x), n_train) for i, (name, x) in enumerate(zip(result.features_used, shares), start=1)]
    return spark.createDataFrame(rows, "position int, feature string, importance double, n_train long")


def score_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the progression of newly exported cases with stored models of the typed enrichment."""
    path = new_work_dir(spark, "models")
    CaseModels.of(_typed_enrichment(spark, data_dir)).save(path)
    scored = CaseModels.load(path).score(build_trusted_cases(spark, data_dir))
    return scored.select("caseid", "cluster_id", "probability", "predicted_progression", "reason")


def tune_progression_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of forests of depth 5, 10 and 15 on cases that their models haven't seen."""
    return compare_depths(typed_cases(spark, data_dir))


def score_case_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's class shares, predicted code and predicted progression text."""
    scored = scored_with_labels(_typed_enrichment(spark, data_dir))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "caseid", vector_to_array("probability").alias("probability"), "predicted_risk_group", "predicted_progression"
    )


def _scored_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_with_labels(_typed_enrichment(spark, data_dir))


def progression_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest accuracy on all, training and held-out cases."""
    scored = _scored_split(spark, data_dir)
    hit = F.when(F.col("predicted_risk_group") == F.col("label_progression"), 1.0).otherwise(0.0)
    return (
        scored.rollup("split")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(hit).alias("accuracy"), F.grouping("split").alias("__g"))
        .select(F.when(F.col("__g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"), "n_rows", "accuracy")
    )


def progression_accuracy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy per onset site."""
    test = _scored_split(spark, data_dir).filter(F.col("split") == "test")
    return accuracy_by(test, "onsetsite").select("onsetsite", "n_rows", "accuracy")


def progression_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cases counted by true and predicted progression class."""
    test = _scored_split(spark, data_dir).filter(F.col("split") == "test")
    return test.groupBy(F.col("progressionrate").alias("label"), F.col("predicted_progression").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def category_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code table behind the category indexes of the enrichment."""
    return category_codes(model_rows(spark, data_dir))


def finalize_enriched_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored cases with the published prediction name and no working vectors."""
    return _typed_enrichment(spark, data_dir).table.select(
        "caseid", "rawPrediction", "probability", "predicted_risk_group"
    )


def enrich_cases_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment of the raw text export, written as Parquet and read back."""
    target = f"{new_work_dir(spark, 'enriched')}/table"
    enrich_and_write(raw_cases(spark, data_dir), target, typed=False)
    return spark.read.parquet(target)


def enrich_cases_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment of the typed case table, written as Parquet and read back."""
    target = f"{new_work_dir(spark, 'enriched')}/table"
    enrich_and_write(typed_cases(spark, data_dir), target, typed=True)
    return spark.read.parquet(target)
