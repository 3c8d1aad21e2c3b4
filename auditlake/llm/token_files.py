"""Token ids of documents in ordered Parquet files that can be read selectively."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditlake.llm.word_memo import WordMemo
from auditlake.session import ensure_checkpoint_dir

#: First bytes of the letters among which white space outside ASCII is found.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3, 0xFF])


class TextTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The split pattern of such tokenizers starts a new token at a space before a
    character that isn't white space, so texts are cut there and the ids of the
    words remembered.  The name of a special token in a text stands for that token.
    White space before it is split in another way, so there is no cut before its first letter.
    """

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(definition)
        special = {token.content.encode()[0] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.uncut = _MAYBE_SPACE | np.isin(np.arange(256), list(special))
        self.encode = WordMemo(self._starts, self._encode_new, (end,))

    def _starts(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data), bool)
        out[:-1] = (data[:-1] == 0x20) & ~self.uncut[data[1:]]
        return out

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64)


_made: dict[tuple, TextTokenizer] = {}


def _tokenizer(*key) -> TextTokenizer:
    """One tokenizer for all tasks of a worker process, with the words it knows."""
    if key not in _made:
        _made.clear()
        _made[key] = TextTokenizer(*key)
    return _made[key]


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    path: str | None = None,
    end: int = 0,
    encoding: str = "dictionary",
    row_group_mb: int = 64,
    page_rows: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> str:
    """Encode every text and write ``doc_id, n_tokens, tokens`` in ascending id order; returns the folder.

    ``tokenizer`` is the JSON definition of a byte-level BPE tokenizer.  Each
    text's ids are followed by ``end``; a null or empty text has only that.
    Ids are stored as a Parquet list column with ``dictionary`` or ``delta``
    encoding.  Row groups hold about ``row_group_mb`` and pages at most
    ``page_rows`` documents; Parquet's page index then lets a reader fetch some
    documents, or only the counts, without reading other ids.

    Rows are cut into ranges of ids and sorted within each, and files follow
    each other by id.  Null ids come first; rows with the same id are ordered by text.
    """
    spark = docs.sparkSession
    path = path or f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/tokens-{uuid.uuid4().hex}"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer, end)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                tokens = encoder.encode(batch.column(1).to_pylist())
                counts = pa.array(np.diff(tokens.offsets.to_numpy()), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), counts, tokens], names=["doc_id", "n_tokens", "tokens"])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(run, "doc_id long, n_tokens long, tokens array<int>").write
        .option("compression", "zstd").option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.writer.version", "PARQUET_1_0" if encoding == "dictionary" else "PARQUET_2_0")
        .option("parquet.block.size", row_group_mb << 20).option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )
    return path


def token_offsets(spark: SparkSession, path: str, columns: DataFrame | None = None) -> DataFrame:
    """Where each document starts in the sequence of all ids: ``doc_id, start, n_tokens``.

    Reads counts only, never the ids.  ``columns`` may be a frame read from the same files
    that has ``file``, ``row``, ``doc_id`` and ``n_tokens``; its other columns pass through.
    """
    rows = columns if columns is not None else token_rows(spark, path)
    files = rows.groupBy("file").agg(F.min("doc_id").alias("least"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.col("least").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    rest = [c for c in rows.columns if c not in ("doc_id", "n_tokens", "file", "row")]
    return rows.join(files, "file").select("doc_id", start.alias("start"), "n_tokens", *rest)


def token_rows(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The documents of written token files with their place: ``file, row, doc_id, n_tokens`` and more columns."""
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    return spark.read.parquet(path).select(*place, "doc_id", "n_tokens", *columns)
