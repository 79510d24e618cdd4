"""Pipeline that turns raw documents into token ids for model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the ``documents`` schema. The stages share executors, so those that run in
Python limit the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.batches import limit_arrow_batch_size
from modelyard.llm.decontamination import drop_contaminated
from modelyard.llm.jaccard import drop_near_duplicates
from modelyard.llm.personal_data import mask_personal_data
from modelyard.llm.quality import drop_low_quality, fit_quality_model
from modelyard.llm.queries import PIECE_MODEL, trusted_ids
from modelyard.llm.segmentation import sample_segmentations
from modelyard.runtime import materialize
from modelyard.sources.catalog import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled as high quality.

    Null and empty texts are dropped. Duplicate rows get the same result, and documents that score
    exactly the threshold are kept.
    """
    return drop_low_quality(docs, fit_quality_model(docs, trusted_ids(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null ids sort last, and duplicate rows are reduced to one. Texts without words are never
    treated as duplicates.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all copies of documents that contain a benchmark item. Null texts are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of sampled encodings per input row. Null or empty text gets one empty encoding."""
    limit_arrow_batch_size(spark)
    return sample_segmentations(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_people),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each to the Parquet files that the one before wrote.

    Texts are read whole, an empty table passes through every stage, and extra columns are carried
    along up to the encoding.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
