"""The operators applied to a folder of Parquet tables: each query takes the session and the
folder, works on the whole table and returns its full result."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payspark.session import new_work_dir, read_table

from . import class_lm, divergence, hard_negatives, html_text, language, mixing, near_duplicates
from . import nearest, packing, repeats, token_files, toxicity

#: The kinds of source that the corpus is mixed from. The tables name none, so the sources are
#: dealt to them by the last digit of their names.
DOMAINS = {"web": "012345", "reference": "67", "forum": "89"}
#: Weights among siblings; groups that are not named weigh 1.
MIXTURE = {
    ("web",): 5.0, ("reference",): 3.0, ("forum",): 2.0,
    ("web", "en"): 4.0, ("reference", "en"): 2.0, ("forum", "en"): 2.0,
}


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every row whose id is divisible by 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(embeddings, F.col("vec_id") % 20 == 0)


def domain(source: Column) -> Column:
    """The kind of a source, null for one whose name ends in no digit."""
    kind = F.lit(None)
    for name, digits in DOMAINS.items():
        kind = F.when(source.rlike(f"[{digits}]$"), name).otherwise(kind)
    return kind


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture: which documents are used, and in which epochs."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_documents(docs).select("doc_id", "source", "lang", "n_chars", "epoch")


def mix_documents(docs: DataFrame, budget_share: float = 0.8, most_epochs: int = 4) -> DataFrame:
    """Mix documents to the weights of MIXTURE, by domain, language and source."""
    levels = {"domain": domain(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    words = mixing.word_count("text")
    return mixing.mix_sources(
        docs, levels, MIXTURE, words, budget_share=budget_share, most_epochs=most_epochs
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing every repeated string of 400 bytes leaves of each document."""
    cleaned = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return cleaned.select(
        "doc_id",
        (removed + F.length("kept")).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; one fold of seven is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = class_lm.score_texts(docs, ~held_out)
    return scored.withColumn("held_out", held_out)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of three is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    labels = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = toxicity.train_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one fold of five is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = language.train_language_model(docs.where(~held_out))
    named = language.identify_language(docs.select("doc_id", "text"), model, into=("lang_pred", "score"))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = html_text.extract_main_text(pages, keep=("url",))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place among sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, vocabulary_file())
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", crc, "sequence_id", "offset")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def negatives_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. The labels follow the vectors closely, so every
    seventh row takes the next label: only then do rows of other labels come near."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    embeddings = read_table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token files, read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, folder, vocabulary, end_id=2)
    found = token_files.read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in the terms they use, and by which terms."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def identified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Documents whose language the model can tell, learnt from those with a known one."""
    model = language.train_language_model(docs)
    names = ("predicted language", "language score")
    known = language.identify_language(docs, model, into=names)
    told = (F.col(names[0]) != language.UNDETERMINED) & (F.col(names[1]) >= least_score)
    return known.where(told).select(*docs.columns)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without their near duplicates and repeated rows: of each group the smallest id
    stays, once."""
    return near_duplicates.keep_one_of_each(docs)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the passages they share, with `n_chars` brought up to date. Characters
    that a cut would split are dropped."""

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode(errors="ignore"))

    cleaned = repeats.remove_repeats(docs)
    text = F.when(F.size("removed") > 0, decoded("kept")).otherwise(F.col("text"))
    changed = cleaned.withColumn("text", text)
    chars = F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", chars).select(*docs.columns)
