"""Text queries over the documents, pages, labels and benchmark tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import CheckError
from loanloom.llm import bpe, toxicity, warc
from loanloom.llm.columns import is_held_out
from loanloom.llm.decontamination import find_leaks
from loanloom.llm.language_model import score_documents, train_language_model
from loanloom.llm.minhash import find_near_duplicates
from loanloom.llm.quality import evaluate_quality
from loanloom.llm.scratch import keep
from loanloom.llm.url_filter import classify_urls
from loanloom.llm.url_rules import ALLOW, BLOCK, Rule
from loanloom.runtime.workspace import new_working_folder
from loanloom.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LANGUAGE_MODEL_FOLDS = 5
TOXICITY_FOLDS = 3
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def load_default_tokenizer() -> bpe.BpeTokenizer:
    """Load the ``TOKENIZER_FILE`` tokenizer from the ``TOKENIZER_DIR`` directory."""
    return bpe.BpeTokenizer(bpe.resolve_tokenizer_path(TOKENIZER_FILE))


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(TOXICITY_FOLDS))
    return toxicity.learn_lexicon(
        toxicity.sample_labelled_examples(_read_documents(spark, data_dir), labels)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or with different values."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each payload's size and digest."""
    archive_dir = new_working_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    digest_columns = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(digest_columns)
        .drop("payload")
    )
    records = keep(records, "archive-contents")
    if gap := warc.quarantined_gaps(records).first():
        raise CheckError(f"an archive that was just written is damaged: {gap.asDict()}")
    pages = warc.restore_pages(records, tuple(digest_columns))
    return pages.select("page_id", *digest_columns, "record_type", "refers_to")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched terms from the trained lexicon."""
    scores = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_matches",
        "terms",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES`` or with character models trained from them."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using ``source`` as the host."""
    return evaluate_quality(_read_documents(spark, data_dir), host="source")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    token_ids = F.col("token_ids")
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), load_default_tokenizer()
    ).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
