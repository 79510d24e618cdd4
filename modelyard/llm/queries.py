"""Predefined queries over a directory of document, label, benchmark and conversation tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import (
    chats,
    decontamination,
    jaccard,
    language_model,
    personal_data,
    quality,
    repeats,
    secret_scan,
    segmentation,
    token_files,
)
from modelyard.llm.expressions import total
from modelyard.llm.spans import span_report
from modelyard.llm.tokenizing import tokenize
from modelyard.runtime import scratch_folder
from modelyard.sources.catalog import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ids of documents labeled as high quality."""
    return (
        read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts, likelihood ratio against trusted text and filter result."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality_model(docs, trusted_ids(spark, tables_dir))
    return quality.score_quality(docs, model)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    return jaccard.near_duplicate_components(read_table(spark, tables_dir, "documents"))


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read back a summary of each document."""
    tokens = tokenize(
        read_table(spark, tables_dir, "documents"), WORD_VOCABULARY, END_OF_DOCUMENT
    )
    path = scratch_folder(spark, "tokens").path
    token_files.write_token_files(tokens, path)
    decoded = token_files.read_token_files(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the spans of known secret formats and random-looking tokens in each document."""
    docs = read_table(spark, tables_dir, "documents")
    model = secret_scan.fit_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    return span_report(secret_scan.find_secrets(docs, model), model.rules())


def personal_data_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's PII spans, such as emails, IPs, and card, phone or account numbers."""
    pii_spans = personal_data.find_personal_data(
        read_table(spark, tables_dir, "documents")
    )
    return span_report(pii_spans, personal_data.RULES)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 80% of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.head.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sampled_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document and verify them by decoding."""
    docs = read_table(spark, tables_dir, "documents")
    return segmentation.sample_segmentations(docs, PIECE_MODEL)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents containing verbatim or paraphrased benchmark items and list the matches."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    leaks = decontamination.find_leaks(docs, benchmark)
    n_leaks = F.size("leaks").cast("long").alias("n_leaks")
    return leaks.select("doc_id", "contaminated", n_leaks, "leaks")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render as training text the distinct conversations that are not a prefix of another."""
    turns = chats.deduplicate_snapshots(read_table(spark, tables_dir, "conversations"))
    n_loss_chars = total(F.col("loss_spans"), lambda span: span["end"] - span["start"])
    return (
        chats.render_chats(turns)
        .withColumn("n_loss_chars", n_loss_chars)
        .drop("loss_spans")
    )


MAXIMAL_CHATS_SQL = """
WITH turns AS (
  SELECT *, text || '<|im_end|>' || chr(10) AS body,
    row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, md5(text)) AS i
  FROM (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text,
      if(count(*) OVER (PARTITION BY conv_id) > 1024,
         floor(coalesce(turn, 9223372036854775807) / 1024)::BIGINT, 0) AS part
    FROM conversations WHERE conv_id IS NOT NULL)),
different AS (
  SELECT history, min(conv_id) AS conv_id, count(*) AS n_copies
  FROM (SELECT conv_id, string_agg(md5(role) || md5(text), '' ORDER BY i) AS history
        FROM turns GROUP BY conv_id)
  GROUP BY history),
maximal AS (
  SELECT conv_id, n_copies FROM different
  QUALIFY NOT starts_with(lead(history, 1, '') OVER (ORDER BY history), history))
SELECT conv_id, part, count(*) AS n_turns, n_copies,
  string_agg('<|im_start|>' || role || chr(10) || body, '' ORDER BY i) AS text,
  sum(CASE role WHEN 'assistant' THEN length(body) ELSE 0 END)::BIGINT AS n_loss_chars
FROM turns JOIN maximal USING (conv_id)
GROUP BY conv_id, part, n_copies
"""
