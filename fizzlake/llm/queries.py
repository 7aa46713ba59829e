"""Queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.llm import language_id, warc
from fizzlake.llm.byte_bpe import ByteBpe
from fizzlake.llm.jaccard_join import JaccardJoin
from fizzlake.llm.language_model import LanguageModel
from fizzlake.llm.line_frequency import evaluate_document_quality
from fizzlake.llm.neighbours import VantageIndex
from fizzlake.llm.residual_packing import ResidualPacker
from fizzlake.llm.sharding import KdTree
from fizzlake.llm.text_signals import SIGNALS
from fizzlake.llm.token_shards import ShardLayout, read_token_pieces, write_token_shards
from fizzlake.llm.tokenizer import ByteLevelTokenizer, token_pieces, vocabulary_path
from fizzlake.llm.word_pieces import count_word_pieces, read_vocabulary
from fizzlake.sources.inputs import input_path
from fizzlake.sources.storage import new_work_dir

TRAINING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_TEXT = 50256
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine neighbours for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return VantageIndex.build(embeddings).search(queries, k=5, relaxation=1.25)


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals, boilerplate removal counts and quality flags."""
    quality_df = evaluate_document_quality(read_table(spark, data_dir, "documents"))
    removal_cols = ("n_removed_lines", "n_removed_words", "depleted")
    return quality_df.select("doc_id", *SIGNALS, "base_failed", "kept", *removal_cols)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by language, source and length into eight shards of similar byte size."""
    dimensions = ("lang", "source", "n_chars")
    content = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        *dimensions,
    )
    sharded_df = KdTree.fit(documents, dimensions, shards=8).assign(documents)
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        size_metric,
        "shard",
        "slot",
        grown_shard,
        *dimensions,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicate them, and read back each page's record."""
    work_dir = new_work_dir(spark, "archives")
    archives = warc.write_pages(
        read_table(spark, data_dir, "pages"), f"{work_dir}/crawled"
    )
    records = warc.resolve_revisits(
        warc.deduplicate_archives(archives, f"{work_dir}/deduplicated")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = read_vocabulary(vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    return count_word_pieces(read_table(spark, data_dir, "documents"), vocabulary)


def stored_token_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as packed token id matrices; read back each piece's location and checksum."""
    tokenizer = ByteLevelTokenizer.from_file(
        vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    layout = ShardLayout(
        end_id=END_OF_TEXT, pad_id=END_OF_TEXT, capacity=SEQUENCE_TOKENS
    )
    documents = read_table(spark, data_dir, "documents")
    shards = write_token_shards(
        documents, tokenizer, new_work_dir(spark, "token_shards"), layout
    )
    return _with_checksums(read_token_pieces(shards))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_file(vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir))
    token_ids = F.col("ids")
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (by ``doc_id``) and raw page (by ``page_id``).

    Document labels are used only to train the text model. Only pages have markup and a URL;
    documents use their source as the host.
    """
    documents = read_table(spark, data_dir, "documents")
    html = F.col("html")
    page_inputs = read_table(spark, data_dir, "pages").select(
        "page_id",
        language_id.extract_visible_text(html).alias("text"),
        language_id.extract_host(F.col("url")).alias("host"),
        language_id.extract_declared_language(html).alias("declared"),
    )
    document_inputs = documents.select("doc_id", "text", F.col("source").alias("host"))
    predictions_df = language_id.identify_languages(
        document_inputs.unionByName(page_inputs, allowMissingColumns=True),
        LanguageModel.fit(documents),
        host_column="host",
        declared_column="declared",
    )
    return predictions_df.select(
        "doc_id", "page_id", *language_id.OUTPUTS, "host", "declared"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token pieces with their training sequence ids and offsets."""
    return sequence_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def sequence_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, each terminated by token id 0, replacing each piece's ids with a checksum."""
    tokenizer = ByteLevelTokenizer.from_file(
        vocabulary_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    pieces = token_pieces(documents, tokenizer, SEQUENCE_TOKENS, end_id=0)
    return ResidualPacker(SEQUENCE_TOKENS).pack(_with_checksums(pieces))


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
