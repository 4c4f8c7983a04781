"""Training corpus from raw documents, in five stages.

1. Lines that a host repeats across its documents are taken out; documents
   left with too little, or with poor text of their own, go.
2. One document of each near-duplicate group stays.
3. Documents that contain benchmark items go.
4. Personal data is replaced by its kind.
5. The sources are interleaved to their target weights.

Each stage reads what the one before it wrote as Parquet.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatrail.llm.decontamination import decontaminate
from climatrail.llm.line_quality import clean_documents
from climatrail.llm.mixing import mix_sources
from climatrail.llm.personal_data import redact
from climatrail.llm.simhash import one_of_each
from climatrail.session import work_dir


def recounted(docs: DataFrame) -> DataFrame:
    """The stated length follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return recounted(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each(docs, shingle_words=3, distance=3)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return recounted(redact(docs))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the stages' tables lie in the shared working folder."""
    path = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
