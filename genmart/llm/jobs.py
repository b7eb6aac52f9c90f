"""The training-data operators applied to whole tables of a folder, with production settings.

Each job takes `(spark, source_dir)`, reads `<source_dir>/documents.parquet` and further tables it
names, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genmart.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    line_rules,
    ngram_join,
    packing,
    paragraph_dedup,
    personal_data,
    piece_counts,
    quality,
    ranked_search,
    suffix_tree_lm,
    whitening,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by word trigrams that are at least 90 % alike, with the component of each."""
    return ngram_join.ngram_groups(_table(spark, source_dir, "documents"), width=3, percent=90)


def exact_text_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group of documents with equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as tokens, cut and packed into sequences of 1,024."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), packing.tokenizer_path("byte_bpe_50k.tiktoken"))


def packed_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conversations in sequences of at most 1,024 tokens, 8 conversations and 768 tokens of answers."""
    lengths = packing.conversation_lengths(_table(spark, source_dir, "conversations"), packing.tokenizer_path("byte_bpe_50k.tiktoken"))
    return packing.pack_examples(lengths, packing.Limits(tokens=1024, segments=8, loss_tokens=768))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of `benchmark` items in documents, with a few words replaced or none."""
    return decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def word_piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greedy word-piece lengths of all documents."""
    return piece_counts.piece_counts(_table(spark, source_dir, "documents"), packing.tokenizer_path("byte_bpe_50k.json"))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document already has."""
    return line_dedup.without_repeated_lines(_table(spark, source_dir, "documents"))


def paragraph_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that repeat one of another document, exactly or nearly, with the one that stays."""
    return paragraph_dedup.repeated_passages(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of all documents, learned from those that `labels` covers."""
    return quality.quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses, card numbers and phone numbers in all documents."""
    return personal_data.personal_data(_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a suffix tree learned from most of them."""
    return suffix_tree_lm.language_scores(_table(spark, source_dir, "documents"))


def embedding_whitening(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vectors of `embeddings` as uncorrelated components of unit variance."""
    return whitening.whitened_components(_table(spark, source_dir, "embeddings"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents keep enough text of their own, beside the lines that many of their source share."""
    return line_rules.judged(_table(spark, source_dir, "documents")).drop("version", "lost_lines")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each `benchmark` item best."""
    return ranked_search.ranked_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
