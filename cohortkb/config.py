"""Column lists, templates, reply texts and retrieval settings shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

# Number columns of the case export that are forced to 32-bit integers.
CASE_INT_COLUMNS = ("ageofonset", "survivalmonths", "diagnosisyear", "motorsymptomsscore")

# Values of the categories in the trusted table, with their other spellings in the export.
CASE_CATEGORIES = {
    "sex": {"Male": ["M"], "Female": ["F"]},
    "onsetsite": {"Limb": [], "Bulbar": [], "Respiratory": [], "Axial": []},
    "familyhistory": {"Yes": ["TRUE"], "No": ["FALSE"]},
    "progressionrate": {"Slow": [], "Moderate": [], "Fast": ["Rapid"]},
}
STAGE_COLUMN = "target_estagio_real"

# Columns a case needs before any enrichment step (the first NULL filter).
REQUIRED_COLUMNS = ("ageofonset", "survivalmonths", "progressionrate", "sex", "gene")

# Columns the classifier additionally needs; a NULL here would stop the feature assembler.
MODEL_REQUIRED_COLUMNS = ("onsetsite", "familyhistory", "motorsymptomsscore")

# Order in which a quarantined row names its first missing column.
QUARANTINE_ORDER = REQUIRED_COLUMNS + MODEL_REQUIRED_COLUMNS

# Categorical inputs of the classifier and the class label column.
CATEGORICAL_COLUMNS = ("sex", "gene", "onsetsite", "familyhistory")
LABEL_SOURCE = "progressionrate"
LABEL_COLUMN = "label_progression"

# Feature lists: clustering on two raw numbers, classification on seven columns in this order.
CLUSTER_FEATURES = ("ageofonset", "survivalmonths")
CLASS_FEATURES = (
    "ageofonset",
    "cluster_id",
    "sex_index",
    "gene_index",
    "familyhistory_index",
    "onsetsite_index",
    "motorsymptomsscore",
)


@dataclass(frozen=True)
class ModelConfig:
    """Settings of the enrichment models."""

    k: int = 3
    kmeans_seed: int = 1
    num_trees: int = 50
    max_depth: int = 10
    forest_seed: int = 42
    train_fraction: float = 0.8
    split_seed: int = 42


# Record and summary templates: `{column}` fields, `{column:.2f}` for two decimals.
RECORD_TEMPLATE = (
    "Case {caseid}: {sex}, onset at {ageofonset}. Gene {gene}, variant {variant}. "
    "Survival {survivalmonths} months, progression {progressionrate}. Stage {target_estagio_real}."
)
SUMMARY_TEMPLATE = (
    "Number of cases: {n_cases}\n"
    "Minimum age of onset: {age_min}\n"
    "Maximum age of onset: {age_max}\n"
    "Mean age of onset: {age_mean:.2f}\n"
    "Median age of onset: {age_median:.1f}\n"
    "Mean survival in months: {survival_mean:.2f}"
)
NULL_TEXT = "unknown"

PROMPT_TEMPLATE = (
    "Answer only from the context.\n<context>\n{context}\n</context>\nQuestion: {question}\nAnswer:"
)

# Knowledge-base document identity.
CASES_SOURCE = "cases_typed"
SUMMARY_DOC_ID = "summary/cases_typed"
SUMMARY_METADATA_SOURCE = "Stats_Summary"

# Text chunking of article pages.
CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
CHUNK_SEPARATORS = ("\n\n", "\n", " ", "")
ARTICLE_SUFFIX = ".txt"

# Built-in hashing embedder.
EMBED_DIM = 256
EMBEDDER_NAME = "hash256"

# Retrieval: candidates per question, documents kept after reranking, relevance weight.
FETCH_K = 20
TOP_K = 5
MMR_LAMBDA = 0.7

# Generation options handed to pluggable generators.
TEMPERATURE = 0.3
MAX_TOKENS = 1000

# Greetings recognised after lower-casing and stripping punctuation.
GREETINGS = (
    "hello", "hi", "hey", "good morning", "good afternoon", "good evening",
    "ola", "olá", "oi", "tudo bem",
)
# Words that ask for raw records.
PRIVACY_TERMS = ("raw data", "json", "dump")
# Words that ask about disease stages.
STAGE_WORDS = ("stage", "stages", "classification", "level", "levels")

# Reply texts the assistant sends for each status.
REPLY_START = "Welcome. Ask a question about the case registry or the article library."
REPLY_GREETING = (
    "Hi there. You can ask about case statistics, such as the age of onset, or about the "
    "articles in the library."
)
REPLY_PRIVACY = "Single case records stay private. Ask for totals or averages instead."
REPLY_NO_STAGES = "The documents found for your question say nothing about disease stages."
REPLY_NO_EVIDENCE = "I don't have enough information about that in the provided context."
REPLY_RAW_RECORD = "I cannot display raw patient data."
REPLY_ERROR = "Sorry, error processing request."
REPLY_NO_INDEX = "System Error: Knowledge base not loaded."


@dataclass(frozen=True)
class RetrievalConfig:
    """Search settings: exact cosine search, then maximal-marginal-relevance reranking."""

    fetch_k: int = FETCH_K
    k: int = TOP_K
    lambda_mult: float = MMR_LAMBDA
    # Rows per block of the blocked similarity join: each co-group holds at most one query
    # block and one document block, so these bound task memory at any table size. Large blocks
    # of equal size keep the copies of either side in the shuffle few.
    query_block_rows: int = 65536
    doc_block_rows: int = 65536
    # Scores computed at a time inside a block.
    tile_scores: int = 1 << 21
    # Approximate search: documents for each list, and the most lists, whose leaders every task holds.
    list_rows: int = 20
    max_lists: int = 16384
    sample_rows: int = 200_000
    # Blocks are split for parallelism only while they keep at least this many rows.
    min_block_rows: int = 512


@dataclass(frozen=True)
class GenerationConfig:
    """Options handed to a supplied text model with every prompt."""

    temperature: float = TEMPERATURE
    max_tokens: int = MAX_TOKENS
    stop: tuple = ()


@dataclass(frozen=True)
class AnswerPolicy:
    """Screening and reply rules of the assistant."""

    greetings: tuple = GREETINGS
    privacy_terms: tuple = PRIVACY_TERMS
    stage_words: tuple = STAGE_WORDS
    verbatim: bool = True
    replies: dict = field(
        default_factory=lambda: {
            "start": REPLY_START,
            "greeting": REPLY_GREETING,
            "privacy": REPLY_PRIVACY,
            "no_stages": REPLY_NO_STAGES,
            "no_evidence": REPLY_NO_EVIDENCE,
            "raw_record": REPLY_RAW_RECORD,
            "error": REPLY_ERROR,
            "no_index": REPLY_NO_INDEX,
        }
    )
