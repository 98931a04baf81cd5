"""A training corpus from raw documents: filter, deduplicate, mix, tokenize.

Each stage takes the documents that the one before it kept and writes its own
as Parquet for the next.  All stages but the last return the columns of
``documents``; the last returns their token ids and the text these decode to.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import VOCABULARY, decode_ids, encode_texts, load_vocabulary
from orderlake.llm.exact_copies import drop_copies
from orderlake.llm.shingle_join import keep_one_of_each
from orderlake.llm.source_mixing import take_mix
from orderlake.llm.toxicity import fit_toxicity, score_toxicity
from orderlake.session import materialize, work_dir
from orderlake.sources.lake import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the toxicity labels scores below one half."""
    if docs.isEmpty():
        return docs
    model = fit_toxicity(docs, read_table(spark, f"{data_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("document"), "text")
    return score_toxicity(rows, model).filter("toxicity < 0.5").select("document.*")


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text: the one with the greatest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set connected by sharing 80% of their five-word shingles."""
    return keep_one_of_each(docs, words=5, percent=80)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or repeatedly."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, their number, and the text they decode to."""
    encoder, table = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    # Written in between: a task then holds one Python worker at a time, not two that both stay in memory.
    encoded = materialize(encode_texts(docs.select("doc_id", "source", "text"), encoder).drop("text"))
    return decode_ids(encoded, table).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; return the tokenized corpus."""
    root = work_dir(spark, "corpus")
    docs = read_table(spark, f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = read_table(spark, path)
    return docs
