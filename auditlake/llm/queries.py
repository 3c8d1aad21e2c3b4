"""Ready-made jobs over a folder with the tables ``documents`` and ``pages``."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import exact_copies as copies
from auditlake.llm import language_id, line_templates, piece_bpe, repeated_passages, secret_scan, similar_texts, source_mix, text_digest
from auditlake.llm import token_files, url_rules

#: Hosts and paths that are allowed or blocked, as ``host, path, verdict``.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _file(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, by Jaccard similarity of five-word shingles of at least 0.8."""
    return similar_texts.similar_texts(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of those that have a fixed form."""

    def summary(found: list[tuple[str, int, int]]) -> dict:
        written = [f"{kind}:{start}:{end}" for kind, start, end in found]
        base = ",".join(w for w in written if not w.startswith("guess"))
        counts = {f"n_{kind}": sum(f[0] == kind for f in found) for kind in ("assign", "access", "hex")}
        return {**counts, "base_sha256": _sha256(base.encode()), "spans": ",".join(written)}

    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    docs = _table(spark, tables_dir, "documents")
    return secret_scan.scan_secrets(docs, summary, schema, words=secret_scan.corpus_words(docs))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of equal texts stays, for every document."""
    return copies.exact_copies(_table(spark, tables_dir, "documents"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents"))


def document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document and of an edited version of it, and how alike they and the next document are."""

    def compare(text: str, following: str, own: np.ndarray, other: np.ndarray) -> dict:
        changed = text_digest.edited(text, following)
        codes = text_digest.digest(changed)
        return {
            "n_chars": len(text), "edited_sha256": _sha256(changed.encode()),
            "fingerprint": text_digest.write_digest(own), "edited_fingerprint": text_digest.write_digest(codes),
            "near_edited": text_digest.likeness(own, codes), "near_next": text_digest.likeness(own, other),
        }

    schema = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return text_digest.compare_neighbours(_table(spark, tables_dir, "documents"), compare, schema)


def piece_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text decoded from them."""

    def summary(ids: pa.ListArray, encoder: piece_bpe.PieceEncoder) -> dict[str, pa.Array]:
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pc.cast(ids.values, pa.string())), ",")
        return {
            "n_tokens": pc.cast(pc.list_value_length(ids), pa.int64()),
            "ids_sha256": pa.array([_sha256(text.encode()) for text in joined.to_pylist()]),
            "decoded_sha256": pa.array([_sha256(text.encode()) for text in encoder.decode(ids)]),
        }

    docs = _table(spark, tables_dir, "documents")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return piece_bpe.encode_documents(docs, _file("piece_bpe_32k.model", tokenizer_dir), result=summary, schema=schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_stream(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and report where each starts, its length and a checksum, read back from there."""
    docs = _table(spark, tables_dir, "documents")
    path = token_files.write_token_files(docs, _file("byte_bpe_50k.json", tokenizer_dir).decode())

    def checksums(batches):
        for batch in batches:
            tokens = batch.column(4)
            values, upto = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            data = memoryview(values.astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], names=["file", "row", "doc_id", "n_tokens", "ids_crc32"])

    rows = token_files.token_rows(spark, path, "tokens")
    rows = rows.mapInArrow(checksums, "file string, row long, doc_id long, n_tokens long, ids_crc32 long")
    return token_files.token_offsets(spark, path, rows)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def mix_levels() -> dict:
    """Domain, language and source of a document; the domain is its form, by length."""
    size = F.length(F.coalesce("text", F.lit("")))
    form = F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("book")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that fill half the corpus's words with sources evened out, some of them in two epochs."""
    docs = _table(spark, tables_dir, "documents")
    return source_mix.mix_sources(docs, mix_levels(), budget_share=0.5, epochs=2).select("doc_id", "epoch", "lang", "source", "n_chars")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in repeated passages of 35 words or more, and a digest of the other words."""
    kept = repeated_passages.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
