"""From raw documents to a training mix, in stages.

Each stage takes (spark, documents, table folder) and returns documents, which
are written and read again as the next stage's input. The last stage returns the
mix: which document to read how often, and in which block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.decontamination import WINDOW_WORDS, contaminated_documents
from tavola.llm.jaccard_join import near_duplicate_groups
from tavola.llm.language_id import UNDETERMINED, fit_language_model, label_rows
from tavola.llm.mixing import mix_sources
from tavola.llm.personal_data import masked_text, personal_spans
from tavola.llm.queries import read_table
from tavola.sources.tables import store_for

#: Near duplicates share this percentage of their shingles of so many words.
ALIKE_PERCENT = 80
SHINGLE_WORDS = 5
#: Benchmark items shorter than a window drop a document when they are this share of its words.
SHORT_ITEMS_SHARE = 0.5


def keyed(docs: DataFrame) -> DataFrame:
    """Rows under a key of id and text, so that an id with several texts stands for each: (key, row)."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("print")).alias("key"), F.struct("*").alias("row"))


def by_key(rows: DataFrame) -> DataFrame:
    """The texts of keyed rows, as documents whose id is the key."""
    return rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with text in some language; ``lang`` becomes the one that the model names.

    Texts that are NULL or have no letter go. Texts in several languages stay,
    under the one that holds most of them. Without any labelled text to learn
    from, the model names none, and ``lang`` stays as it is.
    """
    model = fit_language_model(docs, F.col("doc_id").isNotNull())
    is_named = F.col("lang_pred") != UNDETERMINED
    kept = label_rows(docs, model, docs.columns).where(is_named | F.col("row.text").rlike(r"\p{L}"))
    lang = F.when(is_named, F.col("lang_pred")).otherwise(F.col("row.lang"))
    return kept.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; of repeated rows, one."""
    rows = keyed(docs)
    groups = near_duplicate_groups(by_key(rows), ALIKE_PERCENT, SHINGLE_WORDS)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    # With the key in one type on both sides, the join and the removal of repeated rows need one shuffle of the texts.
    rows = rows.withColumn("key", F.col("key").cast(first.schema["key"].dataType))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Ten of the item's words in a row are enough. Shorter items, such as one-word
    answers, also stand in clean texts: they count only where they make up half
    of the document's words or more.
    """
    rows = keyed(docs)
    found = contaminated_documents(by_key(rows), read_table(spark, sf_dir, "benchmark"))
    leaked = (F.col("longest") >= WINDOW_WORDS) | (F.col("n_hit") >= SHORT_ITEMS_SHARE * F.col("n_words"))
    return rows.join(found.where(F.col("contaminated") & leaked).select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    rows = keyed(docs)
    found = personal_spans(by_key(rows)).where(F.size("spans") > 0).select(F.col("doc_id").alias("key"), "spans").dropDuplicates(["key"])
    text = F.when(F.col("spans").isNotNull(), masked_text(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    masked = rows.join(found, "key", "left").select("row", text.alias("text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select(F.col("row").withField("text", F.col("text")).withField("n_chars", length).alias("row")).select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weigh the sources against each other and lay out what to read."""
    return mix_sources(docs)


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_text),
    ("personal data", without_personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder and return the mix."""
    store = store_for(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return docs
