"""Queries that run each operator on its full table with production settings, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from spendcells.llm.corpus import read_table
from spendcells.llm.embedding_dedup import EmbeddingDedupConfig, embedding_groups
from spendcells.llm.encoding import Encoder, CacheMode, resolve_tokenizer_path
from spendcells.llm.mixing import MixConfig, cyclic_weights, plan_mix
from spendcells.llm.neighbours import SearchConfig, nearest_neighbours
from spendcells.llm.packing import PackingConfig, pack_documents
from spendcells.llm.quality import RankingConfig, score_quality
from spendcells.llm.sharding import plan_shards
from spendcells.llm.simhash import SimHashConfig, simhash_groups
from spendcells.llm.style_tree import extract_main_text
from spendcells.llm.token_counts import Unigram, count_tokens

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)
PACKING_CONFIG = PackingConfig(length=2048, end_id=1)
PACKING_TOKENIZER = "word_bpe_49k.json"
SEARCH_CONFIG = SearchConfig(k=5)
QUERY_ID_MODULUS = 50
NUM_SHARDS = 8
EMBEDDING_DEDUP_CONFIG = EmbeddingDedupConfig(threshold=0.95)
LINE_SIMILARITY = 0.8
RANKING_CONFIG = RankingConfig(accept_score=0.7)
SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=2)
TOKEN_COUNT_VOCABULARY = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix 1.5 times the corpus size, cycling source weights 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX_CONFIG).drop(
        "row_key"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours, excluding itself, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0),
        embeddings,
        SEARCH_CONFIG,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts in the same shard."""
    plan = plan_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine similarity of at least 0.95, and its duplicate group."""
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DEDUP_CONFIG
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
        RANKING_CONFIG,
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, at a Hamming distance of at most 2."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), SIMHASH_CONFIG)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using a SentencePiece model's pieces and scores as a unigram vocabulary."""
    vocabulary = Unigram.from_sentencepiece(
        resolve_tokenizer_path(TOKEN_COUNT_VOCABULARY)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer, replacing each piece's token ids with a checksum."""
    pieces = pack_documents(
        docs,
        Encoder(resolve_tokenizer_path(PACKING_TOKENIZER), CacheMode.BARE_WORDS),
        PACKING_CONFIG,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A hash of ``doc_id`` selects the 25% that is held out."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
