"""Corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one DataFrame; the operators
with their general interfaces are in the other modules of this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.llm.common import draw, read, remainder
from smogscope.llm.decontamination import find_benchmark
from smogscope.llm.exact_dedup import equal_texts, normalised
from smogscope.llm.html_text import learn_layout, main_text
from smogscope.llm.importance_resampling import resample
from smogscope.llm.language_id import language_of, learn_languages
from smogscope.llm.line_quality import judge
from smogscope.llm.lm_scoring import score_documents
from smogscope.llm.merkle_manifest import build_manifest, fold, prove, record_digest
from smogscope.llm.packing import default_encoding, pack
from smogscope.llm.sharding import shard
from smogscope.llm.simhash import near_duplicates
from smogscope.llm.whitening import fit_whitening


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn by importance resampling towards those labelled good and not toxic.

    As large a share is drawn as that of target documents among the labelled ones.  The
    target model is fitted on about 50,000 of them, so their ids can be sent to every task
    and no text is shuffled.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    share = labels.agg(F.avg(F.coalesce("good", F.lit(False)).cast("int"))).first()[0] or 0.0
    return resample(docs, docs.join(F.broadcast(draw(labels.where("good"), "doc_id", 50_000)), "doc_id", "left_semi"), share)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it stands in benchmark items, and in which."""
    found = find_benchmark(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    trees = learn_languages(docs.where(~held_out))
    found = language_of(spark, trees)(F.col("text"))
    return (
        docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from nine tenths of the documents."""
    docs = read(spark, data_dir, "documents")
    training = remainder(F.col("doc_id"), 10) != 0
    scored = score_documents(docs, training)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in windows of 1024 tokens."""
    packed = pack(read(spark, data_dir, "documents"), default_encoding())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 16, and the slot of every document in a reproducible shuffle."""
    return shard(read(spark, data_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, data_dir, "pages")
    text = main_text(learn_layout(pages))(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf in the Merkle tree of the table, its proof, and whether the row still fits it.

    To show that a changed row is noticed, ``n_chars`` is raised by one before the check where 7
    divides the CRC-32 of the id.
    """
    digest = lambda n_chars: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.coalesce(remainder(F.col("doc_id"), 7) == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    leaves = read(spark, data_dir, "documents").select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    manifest = build_manifest(leaves, "leaf", "lang", "doc_id")
    root = F.lit((manifest.root().first() or [None])[0])
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return (
        prove(manifest).join(manifest.subroots(), "tree")
        .select("row.doc_id", "leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                fold(F.coalesce("row.changed", "leaf"), F.col("path")).alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, white space aside, and whether the document stays."""
    found = equal_texts(read(spark, data_dir, "documents"), normalised(F.col("text")))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, one row for each.

    Entries are first coded as whole numbers, 1,024 to the unit.  Embeddings with a null, non-finite or huge
    entry are left out, as are those of another length than most.
    """
    coded = lambda c: F.when(F.abs(c) < 2.0**30, F.floor(c.cast("double") * 1024) + 100_000)
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", coded).alias("vector"))
    vectors = vectors.where(F.forall("vector", lambda c: c.isNotNull()) & (F.size("vector") > 0))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.where(F.size("vector") == F.lit(usual.size if usual else 0))
    fitted = fit_whitening(vectors, "vector")
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*map(F.lit, fitted.explained()))
    return (
        vectors.select("vec_id", fitted.components(F.col("vector")).alias("found"))
        .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                F.get(shares, F.col("place")).alias("explained"), F.lit(fitted.error).alias("identity_error"))
    )
