"""Sample SentencePiece encodings for subword regularization and decode them back to text.

Both operations take a single pass with no shuffle. Samples depend only on a row's id, its text
and the seed, so they are deterministic across task retries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm import documents
from modelyard.llm.batches import (
    Columns,
    list_array,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
)
from modelyard.llm.gumbel_search import sample_without_replacement
from modelyard.llm.lattice import Lattice, Vocabulary
from modelyard.llm.tokenizing import read_vocabulary

# The lattice and paths for a chunk use about 100 times the chunk's size in memory.
_CHUNK_BYTES = 2**20
_SAMPLE_FIELDS = ("ids", "log_probability", "log_inclusion")
_SEGMENTED_SCHEMA = (
    "doc_id bigint, "
    "samples array<struct<ids:array<int>,log_probability:double,log_inclusion:double>>, "
    "round_trips boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = 2,
    sharpness: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` encodings of the full text for each ``doc_id``, without replacement.

    An encoding's probability is proportional to the product of its piece weights raised to the
    power of ``sharpness``. Each entry in ``samples`` contains ``ids``, ``log_probability`` and
    ``log_inclusion``. ``round_trips`` is true if every sample decodes to exactly the input text.

    If a text has fewer encodings, all are returned; null or empty text has one empty encoding.
    Returns one row per input row. Duplicate rows get identical samples, and a null id is treated
    like any other key. Other columns are ignored.
    """
    if n_samples < 1:
        raise ValueError(f"n_samples must be at least 1, not {n_samples}")
    seeded = documents.select_texts(docs).withColumn(
        "seed", F.xxhash64(F.lit(seed), "doc_id")
    )
    encode = partial(
        _encode, _broadcast_vocabulary(docs, model_path), n_samples, sharpness
    )
    return map_chunks(seeded, encode, _SEGMENTED_SCHEMA, max_bytes=_CHUNK_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` array and return ``doc_id`` and ``text``.

    Null arrays, null ids, control ids and out-of-vocabulary ids decode to an empty string. Invalid
    UTF-8 is replaced with U+FFFD. Returns one row per input row. Other columns are ignored.
    """
    vocabulary = _broadcast_vocabulary(encoded, model_path)
    vocab_size = len(vocabulary.value.spellings)

    def decode(batch: pa.RecordBatch) -> Columns:
        offsets = lengths_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        decoded = vocabulary.value.decode(batch["ids"].flatten(), offsets).to_pylist()
        return batch["doc_id"], [text.decode(errors="replace") for text in decoded]

    valid_ids = F.filter(
        "ids", lambda piece_id: piece_id.between(0, vocab_size - 1)
    ).alias("ids")
    ids_df = encoded.select(documents.doc_id(), valid_ids)
    return map_partitions(ids_df, partial(map, decode), "doc_id bigint, text string")


def _broadcast_vocabulary(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Vocabulary.from_model(read_vocabulary(model_path))
    )


def _encode(
    vocabulary: Broadcast, n_samples: int, sharpness: float, chunk: pa.RecordBatch
) -> Columns:
    lattice = Lattice(chunk["text"], vocabulary.value, sharpness)
    samples = sample_without_replacement(
        lattice, chunk["seed"].to_numpy().view("u8"), n_samples
    )
    texts = chunk["text"].cast(pa.large_binary())
    round_trips = True
    by_sample = []
    for exists, pieces, offsets, *scores in samples:
        decoded = vocabulary.value.decode(pieces, offsets)
        round_trips &= ~exists | np.asarray(pc.equal(decoded, texts))
        fields = [list_array(pieces, offsets), *scores]
        by_sample.append(pa.StructArray.from_arrays(fields, _SAMPLE_FIELDS))
    exists = np.column_stack([sample.exists for sample in samples])
    text_idx, sample_idx = np.nonzero(exists)
    by_text = pa.concat_arrays(by_sample).take(sample_idx * len(chunk) + text_idx)
    return (
        chunk["doc_id"],
        list_array(by_text, lengths_to_offsets(exists.sum(axis=1))),
        round_trips,
    )
