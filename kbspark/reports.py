"""Ready-made reports over a folder of the project's tables.

Each function takes a session and the folder holding ``TABLE.parquet`` datasets and returns a
lazy DataFrame built from the operators. Jobs that write (crawl, convert, enrich, publish) live in
:mod:`kbspark.plans` and :mod:`kbspark.streaming`; their report functions write to a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kbspark.functions import replies as R
from kbspark.functions.text import LOG_CHARS, PREVIEW_CHARS, PROMPT_CHARS, is_blank, text_prefix
from kbspark.functions import vectors as V
from kbspark.operators import enrich as E
from kbspark.operators import runs as G
from kbspark.operators import skip as S
from kbspark.operators import tickets as T
from kbspark.operators.encoders import QUERY_INSTRUCTION, TICKET_DIM, embed_texts as _embed_texts
from kbspark.operators.fetch import fetch_index as _fetch_index, replay_fetch
from kbspark.operators.html import extract_article_text as _article_text, extract_catalog as _catalog
from kbspark.sources.ledger import typed_ledger
from kbspark.sources.objects import (
    ARTICLE_PREFIX,
    PAGE_SUFFIX,
    TEXT_SUFFIX,
    TICKET_SUFFIX,
    list_objects as _list_objects,
    read_texts as _read_texts,
)
from kbspark.sources.tables import Tables, read_table
from kbspark.functions import text as X
from kbspark.operators import ann as ANN
from kbspark.operators import quality as QA
from kbspark.operators import search as Q
from kbspark.operators.coverage import catalog_coverage as _coverage
from kbspark.operators.model_client import call_article_models as _call_models, recorded_transport
from kbspark.operators.topics import vector_topics
from kbspark.operators.word_search import best_matches
from kbspark.plans import articles as PA
from kbspark.plans import refresh as PR
from kbspark.plans import retire as PX
from kbspark.plans import tickets as PT
from kbspark.session import new_work_dir
from kbspark.sinks.collection import current_record
from kbspark.sinks.files import exists
from kbspark.sinks.writers import EXACT_CSV_OPTIONS, write_partition
from kbspark.sources.ledger import read_ledger_csv


# ---------------------------------------------------------------- listing, texts, ledger


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Article bucket listing: prefix ``knowledge_base``, ``.txt`` in any case."""
    return _list_objects(Tables(spark, root).text_objects.select("blob_path"), ARTICLE_PREFIX, TEXT_SUFFIX)


def read_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every text object as UTF-8 text with its length in code points."""
    return _read_texts(Tables(spark, root).text_objects.select("blob_path", "content")).select(
        "blob_path", "text", F.col("n_chars").cast("int")
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger table (all strings, as read from its CSV) as typed rows."""
    return typed_ledger(Tables(spark, root).ledger)


def filter_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Each stage's suffix rule: case-blind ``.html`` and ``.txt``, exact ``.json``."""
    t = Tables(spark, root)
    pages = t.bronze_objects.where(F.lower("blob_path").endswith(PAGE_SUFFIX)).select(
        F.lit("bronze").alias("source"), F.col("blob_path").alias("path")
    )
    texts = t.text_objects.where(F.lower("blob_path").endswith(TEXT_SUFFIX)).select(
        F.lit("text").alias("source"), F.col("blob_path").alias("path")
    )
    tickets = t.ticket_results.where(F.col("file_name").endswith(TICKET_SUFFIX)).select(
        F.lit("ticket").alias("source"), F.col("file_name").alias("path")
    )
    return pages.unionByName(texts).unionByName(tickets)


def text_prefix_report(spark: SparkSession, root: str) -> DataFrame:
    """Prompt (1000), preview (500) and log (100) cuts of every text, in code points."""
    texts = read_texts(spark, root)
    return texts.select(
        "blob_path",
        text_prefix("text", PROMPT_CHARS).alias("prompt_text"),
        text_prefix("text", PREVIEW_CHARS).alias("preview"),
        text_prefix("text", LOG_CHARS).alias("log_text"),
    )


def blank_text_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Blank texts with the default label and zero vector, decided without any model call."""
    return E.blank_text_defaults(read_texts(spark, root)).select("blob_path", "blank", "classification", "embedding")


def unprocessed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed text objects whose file name is not in the ledger (exact match)."""
    t = Tables(spark, root)
    return S.unprocessed_files(list_objects(spark, root), t.ledger)


# ---------------------------------------------------------------- model replies


def _replies(spark: SparkSession, root: str, model: str) -> DataFrame:
    return Tables(spark, root).model_replies.where(F.col("model") == model).dropDuplicates()


def parse_label(spark: SparkSession, root: str) -> DataFrame:
    """Raw answer text of each distinct classifier reply (NULL for a failed reply)."""
    r = _replies(spark, root, E.CLASSIFIER)
    return r.select("blob_path", "replied_at", R.parse_label("http_status", "body").alias("raw"))


def normalize_label(spark: SparkSession, root: str) -> DataFrame:
    """Each classifier reply's raw answer mapped to ``legislacao`` or ``sistema``."""
    return parse_label(spark, root).select("blob_path", "replied_at", R.normalize_label("raw").alias("label"))


def parse_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Vector of each distinct embedder reply, or 768 zeros with ``failed``."""
    r = _replies(spark, root, E.EMBEDDER)
    vec = R.reply_vector("http_status", "body")
    out = r.select("blob_path", "replied_at", vec.alias("_v"))
    return out.select(
        "blob_path",
        "replied_at",
        F.coalesce("_v", R.zero_vector()).alias("vector"),
        F.col("_v").isNull().alias("failed"),
        F.size(F.coalesce("_v", R.zero_vector())).cast("int").alias("dim"),
    )


def model_requests(spark: SparkSession, root: str) -> DataFrame:
    """Classifier and embedder request bodies for every non-blank text."""
    texts = read_texts(spark, root).where(~is_blank("text"))
    return texts.select(
        "blob_path", R.classify_request("text").alias("classify_body"), R.embed_request("text").alias("embed_body")
    )


def _enriched_all(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return E.enrich_documents(read_texts(spark, root).select("blob_path", "text"), t.model_replies)


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Label of every text object from its recorded classifier reply."""
    return _enriched_all(spark, root).select("blob_path", "classification", "classify_error")


def embed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Vector of every text object from its recorded embedder reply."""
    return _enriched_all(spark, root).select("blob_path", "embedding", "embed_error")


def enrich_documents(spark: SparkSession, root: str) -> DataFrame:
    """Label and vector of every text object in one pass over the replies."""
    return _enriched_all(spark, root).select(
        "blob_path", "classification", "classify_error", "embedding", "embed_error"
    )


# ---------------------------------------------------------------- catalog and pages


def extract_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items of index pages that answered 200, in page order."""
    pages = Tables(spark, root).index_pages.where(F.col("status") == 200).select("page_id", "html")
    return _catalog(PA.spread(pages))


def fetch_index(spark: SparkSession, root: str) -> DataFrame:
    """One fetch per index page; pages that are not ok are reported with NULL html."""
    return _fetch_index(Tables(spark, root).index_pages)


def url_slug(spark: SparkSession, root: str) -> DataFrame:
    """Slug and bronze object path of each different catalog link."""
    return S.catalog_paths(extract_catalog(spark, root).select("link").distinct()).select("link", "slug", "bronze_path")


def slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Slugs shared by two or more distinct links, with the links sorted by code point."""
    links = S.catalog_paths(extract_catalog(spark, root)).select("slug", "link").distinct()
    grouped = links.groupBy("slug").agg(
        F.count(F.lit(1)).cast("int").alias("n_links"), F.array_sort(F.collect_list("link")).alias("links")
    )
    return grouped.where(F.col("n_links") >= 2)


def unfetched_links(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items whose page is not stored in bronze yet."""
    t = Tables(spark, root)
    return S.unfetched_links(extract_catalog(spark, root), t.bronze_objects.select("blob_path")).select(
        "page_id", "pos", "link", "bronze_path"
    )


def cap_downloads(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` catalog items, counted before already-stored pages are skipped."""
    t = Tables(spark, root)
    items = S.catalog_paths(extract_catalog(spark, root))
    if n > 0:
        items = items.orderBy("page_id", "pos").limit(n)
    stored = S.keys_present(t.bronze_objects, "blob_path", "bronze_path")
    return items.join(stored, on="bronze_path", how="left_anti").select("page_id", "pos", "link", "bronze_path")


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct catalog link fetched from the recorded server, up to five attempts."""
    return replay_fetch(extract_catalog(spark, root), Tables(spark, root).fetch_attempts)


def silver_path(spark: SparkSession, root: str) -> DataFrame:
    """Silver text object name of each stored ``.html`` page."""
    pages = Tables(spark, root).bronze_objects.where(F.lower("blob_path").endswith(PAGE_SUFFIX))
    return pages.select("blob_path", X.silver_path("blob_path").alias("silver_path"))


def unconverted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pages whose silver object does not exist yet."""
    t = Tables(spark, root)
    return S.unconverted_pages(t.bronze_objects.select("blob_path"), t.text_objects.select("blob_path")).select(
        "blob_path", "silver_path"
    )


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """For each silver name, the stored page that converts to it: the first in listing order."""
    cands = S.page_candidates(Tables(spark, root).bronze_objects.select("blob_path"))
    return S.first_per_key(cands, "silver_path", "blob_path", count_as="n_candidates")


def extract_article_text(spark: SparkSession, root: str) -> DataFrame:
    """Article body text of every stored page."""
    pages = Tables(spark, root).bronze_objects.select("blob_path", "html")
    return _article_text(PA.spread(pages)).select("blob_path", "text")


# ---------------------------------------------------------------- tickets


def read_ticket_results(spark: SparkSession, root: str) -> DataFrame:
    """Envelope of each ``.json`` ticket file: ok flag, ticket id and tool-call argument string."""
    return T.read_ticket_results(Tables(spark, root).ticket_results).select("source_file", "ok", "custom_id", "arguments")


def ticket_fields(spark: SparkSession, root: str) -> DataFrame:
    """The five summary fields as compact JSON text, for files that have an argument string."""
    env = T.read_ticket_results(Tables(spark, root).ticket_results).where(F.col("arguments").isNotNull())
    return T.ticket_fields(env.select("source_file", "arguments")).drop("arguments")


def complete_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Which parsed tickets have all five fields filled."""
    return T.complete_tickets(ticket_fields(spark, root).where(F.col("parsed")))


def ticket_text(spark: SparkSession, root: str) -> DataFrame:
    """Passage of each complete ticket file (NULL for the others)."""
    return T.ticket_text(Tables(spark, root).ticket_results)


def ticket_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ticket files that cannot become passages, with the reason."""
    return T.ticket_rejects(Tables(spark, root).ticket_results)


def text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Passage count and mean length in code points."""
    return T.text_stats(ticket_text(spark, root))


def embed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Accepted passages with their ticket-encoder vectors."""
    acc = T.accepted_tickets(Tables(spark, root).ticket_results).select("source_file", "texto")
    return _embed_texts(acc, "texto", "embeddings")


def embed_texts(spark: SparkSession, root: str) -> DataFrame:
    """Search question texts encoded with the ticket encoder, as the embedding endpoint does."""
    qs = Tables(spark, root).search_questions.select("question_id", "text")
    return _embed_texts(PA.spread(qs), "text", "vector").select("question_id", "vector")


def embed_questions(spark: SparkSession, root: str) -> DataFrame:
    """Search questions encoded for retrieval, with the query instruction before each text."""
    qs = Tables(spark, root).search_questions.select("question_id", "text")
    return _embed_texts(PA.spread(qs), "text", "vector", instruction=QUERY_INSTRUCTION).select("question_id", "vector")


# ---------------------------------------------------------------- gold runs and collection


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every gold run row with its vector size."""
    return G.read_runs(Tables(spark, root).gold_runs).select(
        "run_ts", "source_file", "custom_id", "canal", "texto", "embeddings", "n_dim"
    )


def latest_run_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest run's row of each ticket."""
    return G.latest_run_rows(Tables(spark, root).gold_runs).select(
        "custom_id", "run_ts", "source_file", "canal", "texto", "embeddings"
    )


def duplicate_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages embedded more than once across runs."""
    return G.duplicate_passages(Tables(spark, root).gold_runs)


def vector_shape(spark: SparkSession, root: str) -> DataFrame:
    """Count, smallest and largest vector size and zero vectors of all ticket vectors."""
    return G.vector_shape(Tables(spark, root).gold_runs)


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Norm and unit vector of every ticket vector (NULL unit for zero vectors)."""
    gold = Tables(spark, root).gold_runs.select("run_ts", "source_file", "embeddings")
    return V.with_unit_vector(gold, "embeddings").select("run_ts", "source_file", "norm", "unit")


def assign_point_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based ids in ``(run_ts, source_file)`` order."""
    gold = Tables(spark, root).gold_runs.select("run_ts", "source_file")
    return G.assign_dense_ids(gold).select("id", "run_ts", "source_file")


def collection_points(spark: SparkSession, root: str) -> DataFrame:
    """Numbered ticket rows as collection points."""
    gold = Tables(spark, root).gold_runs.select("run_ts", "source_file", "texto", "embeddings")
    return G.collection_points(G.assign_dense_ids(gold))


def vector_json(spark: SparkSession, root: str) -> DataFrame:
    """Compact JSON text of the vector of each embedder reply."""
    return parse_embedding(spark, root).select("blob_path", "replied_at", R.vector_json("vector").alias("json"))


# ---------------------------------------------------------------- search


def _collection_size(gold: DataFrame) -> int:
    return G.validate_vectors(gold, "embeddings")


def _points(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    gold = Tables(spark, root).gold_runs.select("run_ts", "source_file", "texto", "embeddings")
    dim = _collection_size(gold)
    return G.collection_points(G.assign_dense_ids(gold)), dim


def cosine_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Exact top-k collection points per valid question by cosine similarity."""
    points, dim = _points(spark, root)
    questions = Tables(spark, root).search_questions.select("question_id", "embedding")
    return Q.cosine_top_k(points, questions, dim, k)


def similar_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Question and point pairs whose cosine reaches the threshold."""
    points, dim = _points(spark, root)
    questions = Tables(spark, root).search_questions.select("question_id", "embedding")
    return Q.similar_pairs(points, questions, dim, threshold)


def approx_cosine_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Approximate top-k per valid question through an inverted-file index over the collection."""
    points, dim = _points(spark, root)
    questions = Tables(spark, root).search_questions.select("question_id", "embedding")
    return ANN.ivf_top_k(points, questions, dim, k)


def ticket_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Answer free-text questions with the most similar ticket passages.

    The passages of every run are encoded with the ticket encoder, and so are the questions (with
    the query instruction), so both sides share one vector space; then an exact top-k search.
    """
    t = Tables(spark, root)
    gold = t.gold_runs.select("run_ts", "source_file", "texto")
    numbered = G.assign_dense_ids(gold)  # before encoding: sorting reads its input twice
    points = G.collection_points(_embed_texts(PA.spread(numbered), "texto", "embeddings"))
    questions = _embed_texts(
        PA.spread(t.search_questions.select("question_id", "text")), "text", "embedding", instruction=QUERY_INSTRUCTION
    )
    hits = Q.cosine_top_k(points, questions.select("question_id", "embedding"), TICKET_DIM, k)
    passages = numbered.select("id", "texto")
    return hits.join(passages, on="id").join(t.search_questions.select("question_id", F.col("text").alias("question")), on="question_id").select(
        "question_id", "question", "rank", "id", "score", "texto"
    )


# ---------------------------------------------------------------- jobs with writes


def _work(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name)


def crawl_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Crawl the index pages, fetch new article pages from the recorded server, store them."""
    t = Tables(spark, root)
    work = _work(spark, "crawl")
    recorded = t.fetch_attempts
    return PA.crawl_to_bronze(
        t.index_pages, lambda links: replay_fetch(links, recorded), t.bronze_objects.select("blob_path"),
        f"{work}/bronze", f"{work}/staged-1",
    )


def rerun_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Crawl twice, as a daily schedule does; the second run retries only links that failed."""
    t = Tables(spark, root)
    work = _work(spark, "recrawl")
    recorded = t.fetch_attempts

    def fetch(links: DataFrame) -> DataFrame:
        return replay_fetch(links, recorded)

    PA.crawl_to_bronze(t.index_pages, fetch, t.bronze_objects.select("blob_path"), f"{work}/bronze", f"{work}/staged-1")
    stored = t.bronze_objects.select("blob_path").unionByName(spark.read.parquet(f"{work}/bronze").select("blob_path"))
    return PA.crawl_to_bronze(t.index_pages, fetch, stored, f"{work}/bronze", f"{work}/staged-2")


def write_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Store the crawl's fetched pages once per path; returns the store, with the added objects as ``new``."""
    t = Tables(spark, root)
    work = _work(spark, "bronze")
    recorded = t.fetch_attempts
    PA.crawl_to_bronze(t.index_pages, lambda links: replay_fetch(links, recorded), t.bronze_objects.select("blob_path"),
           f"{work}/bronze", f"{work}/staged-1")
    added = spark.read.parquet(f"{work}/bronze").select("blob_path", "html", F.lit(True).alias("new"))
    return t.bronze_objects.select("blob_path", "html", F.lit(False).alias("new")).unionByName(added)


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Convert stored pages to article text once per silver name and store the texts."""
    t = Tables(spark, root)
    work = _work(spark, "silver")
    return PA.bronze_to_silver(t.bronze_objects, t.text_objects.select("blob_path"), f"{work}/silver", f"{work}/staged")


def write_silver(spark: SparkSession, root: str) -> DataFrame:
    """Store converted article texts once per name, empty texts included; returns what was written."""
    t = Tables(spark, root)
    work = _work(spark, "silver")
    PA.bronze_to_silver(t.bronze_objects, t.text_objects.select("blob_path"), f"{work}/silver", f"{work}/staged")
    return spark.read.parquet(f"{work}/silver").select(F.col("blob_path").alias("silver_path"), "text")


def _enrichment_run(spark: SparkSession, root: str, retry_failed: bool = False):
    t = Tables(spark, root)
    work = _work(spark, "enrich")
    targets = {"warehouse": f"{work}/warehouse", "ledger": f"{work}/ledger", "staging": f"{work}/staging"}
    run_id, staged = PA.silver_to_warehouse(
        t.text_objects, t.model_replies, targets["warehouse"], targets["ledger"], targets["staging"],
        base_ledger=t.ledger, retry_failed=retry_failed,
    )
    return run_id, staged, targets


def silver_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Enrich texts not in the ledger; write the warehouse run, then the ledger rows."""
    _, staged, _ = _enrichment_run(spark, root)
    return PA.run_outputs(staged)


def enriched_rows(spark: SparkSession, root: str) -> DataFrame:
    """The staged rows of one enrichment run, with the full text."""
    _, staged, _ = _enrichment_run(spark, root)
    return staged.select("blob_path", "file_name", "text", "classification", "embedding")


def warehouse_rows(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse export of one enrichment run."""
    _, staged, _ = _enrichment_run(spark, root)
    return PA.warehouse_rows(staged)


def ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows of one enrichment run, all with the run's processing time."""
    _, staged, _ = _enrichment_run(spark, root)
    return PA.ledger_rows(staged)


def append_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table after one enrichment run's write."""
    _, _, targets = _enrichment_run(spark, root)
    if not exists(spark, targets["warehouse"]):
        return spark.createDataFrame([], "run_id string, blob_path string, file_name string, classification string, embedding_json string, text_preview string")
    wh = spark.read.parquet(targets["warehouse"])
    return wh.select(F.col("run_id").cast("string"), "blob_path", "file_name", "classification", "embedding_json", "text_preview")


def append_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after one enrichment run's append: every old row plus the run's rows, as text."""
    _, _, targets = _enrichment_run(spark, root)
    base = Tables(spark, root).ledger.select("file_name", "classification", "processed_at")
    return base.unionByName(read_ledger_csv(spark, targets["ledger"]))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one enrichment run: found, done, pending, blank, failed, written."""
    run_id, staged, targets = _enrichment_run(spark, root)
    if run_id is None:
        written = staged.limit(0)
    else:
        written = spark.read.parquet(f"{targets['warehouse']}/run_id={run_id}")
    return PA.stage_counts(list_objects(spark, root), staged, written)


def retry_failed_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Pending objects with their outcome when failed model calls are held for a later run."""
    _, staged, _ = _enrichment_run(spark, root, retry_failed=True)
    failed = F.col("classify_error") | F.col("embed_error")
    return staged.select(
        "blob_path",
        "file_name",
        F.when(failed, F.lit("held")).otherwise(F.lit("written")).alias("outcome"),
        F.col("classify_error").alias("classify_failed"),
        F.col("embed_error").alias("embed_failed"),
    )


def tickets_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Ticket files to one embedded gold run plus its rejects."""
    work = _work(spark, "gold")
    return PT.tickets_to_gold(Tables(spark, root).ticket_results, f"{work}/gold", f"{work}/rejects").drop("fields")


def ticket_run_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each top-level field of the ticket files as a gold run keeps it, one row per file and field."""
    work = _work(spark, "gold")
    run = PT.tickets_to_gold(Tables(spark, root).ticket_results, f"{work}/gold", f"{work}/rejects")
    fields = run.select("source_file", F.explode("fields").alias("field", "value"))
    return fields.where(~F.col("field").isin("texto", "embeddings"))  # the run has its own


def ticket_topics(spark: SparkSession, root: str) -> DataFrame:
    """Ten topics of the newest tickets by the direction of their vectors, to show which problems recur."""
    return vector_topics(latest_run_rows(spark, root), "custom_id", "embeddings")


def gold_to_collection(spark: SparkSession, root: str) -> DataFrame:
    """Publish every gold run as the new cosine collection version; returns its points."""
    work = _work(spark, "collection")
    return PT.gold_to_collection(Tables(spark, root).gold_runs, f"{work}/collection").select("id", "vector", "payload")


def replace_collection(spark: SparkSession, root: str) -> DataFrame:
    """The collection record after publishing the gold runs: version, size, metric and points."""
    work = _work(spark, "collection")
    PT.gold_to_collection(Tables(spark, root).gold_runs, f"{work}/collection")
    return current_record(spark, f"{work}/collection")


def preview(spark: SparkSession, root: str) -> DataFrame:
    """First rows of two stages: five listed files and three passages cut to 100 characters."""
    files = list_objects(spark, root).orderBy("blob_path").limit(5)
    files = files.select(F.lit("file").alias("kind"), F.col("blob_path").alias("value"), "blob_path")
    w_files = Window.partitionBy("kind").orderBy("blob_path")
    passages = ticket_text(spark, root).where(F.col("texto").isNotNull()).orderBy("source_file").limit(3)
    passages = passages.select(F.lit("passage").alias("kind"), text_prefix("texto", LOG_CHARS).alias("value"),
                               F.col("source_file").alias("blob_path"))
    both = files.unionByName(passages)
    return both.select("kind", F.row_number().over(w_files).cast("int").alias("n"), "value")


# ---------------------------------------------------------------- renewal and reach


def call_article_models(spark: SparkSession, root: str) -> DataFrame:
    """Every call to both article models, answered from the recorded replies."""
    t = Tables(spark, root)
    return _call_models(read_texts(spark, root).select("blob_path", "text"), recorded_transport(t.model_replies))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Links of each help-centre category, and how many are stored, converted and processed."""
    t = Tables(spark, root)
    items = extract_catalog(spark, root).join(t.index_pages.select("page_id", "site"), on="page_id")
    return _coverage(items, t.bronze_objects, t.text_objects, t.ledger)


def crawl_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The whole article flow in one run, from index pages to the warehouse, with catalog data."""
    t = Tables(spark, root)
    recorded = t.fetch_attempts
    return PR.crawl_to_warehouse(
        t.index_pages, lambda links: replay_fetch(links, recorded), t.bronze_objects, t.text_objects, t.ledger, t.model_replies, _work(spark, "flow")
    )


def refresh_stored_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored articles fetched again, and whether their text failed to come, changed or stayed."""
    t = Tables(spark, root)
    work = _work(spark, "refresh")
    recorded = t.fetch_attempts
    return PR.refresh_stored_pages(
        t.index_pages, lambda links: replay_fetch(links, recorded), t.bronze_objects, t.text_objects, f"{work}/bronze", f"{work}/silver", f"{work}/staged"
    )


def retire_unlisted_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles that their site's index no longer lists, removed from every store."""
    t = Tables(spark, root)
    work = _work(spark, "retire")
    return PX.retire_unlisted_articles(t.index_pages, t.bronze_objects, t.text_objects, typed_ledger(t.ledger), f"{work}/removed", f"{work}/staged")


def reenrich_changed_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts that changed after they were processed, with their new results."""
    t = Tables(spark, root)
    work = _work(spark, "reenrich")
    return PR.reenrich_changed_texts(
        t.text_objects, typed_ledger(t.ledger), t.model_replies, f"{work}/warehouse", f"{work}/ledger", f"{work}/staged"
    )


def warehouse_formats(spark: SparkSession, root: str) -> DataFrame:
    """One run's export rows appended to a Parquet and to a CSV warehouse, both read back."""
    rows = warehouse_rows(spark, root)
    work = _work(spark, "formats")
    out = []
    for name, options in (("parquet", {}), ("csv", EXACT_CSV_OPTIONS)):
        path = write_partition(rows, f"{work}/{name}", "run_id", "first", name, options)
        out.append(spark.read.schema(rows.schema).format(name).options(**options).load(path).select(F.lit(name).alias("format"), *rows.columns))
    return out[0].unionByName(out[1]).select("format", "blob_path", "file_name", "classification", "embedding_json", "text_preview")


def conversations_to_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that ask a model to summarise each support conversation, as written for a batch run."""
    work = _work(spark, "requests")
    return PT.write_requests(read_table(spark, root, "conversations"), f"{work}/requests", f"{work}/staged")


def _articles(t: Tables) -> DataFrame:
    """The listed article objects with their texts."""
    return _read_texts(_list_objects(t.text_objects.select("blob_path", "content"), ARTICLE_PREFIX, TEXT_SUFFIX, keep=("content",))).select("blob_path", "text")


def articles_to_collection(spark: SparkSession, root: str) -> DataFrame:
    """The passages of all articles as a searchable collection holds them."""
    work = _work(spark, "articles")
    points = PT.articles_to_collection(_articles(Tables(spark, root)), f"{work}/collection", f"{work}/staged")
    return points.select("id", "payload.blob_path", "payload.start", F.col("payload")[G.PAYLOAD_FIELD].alias("passage"), "vector")


def article_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten articles that best match each question by their words."""
    t = Tables(spark, root)
    return best_matches(_articles(t), t.search_questions, "blob_path", "question_id")


# ---------------------------------------------------------------- data quality


def ledger_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that can never match a listed object, or carry bad times, or repeat."""
    return QA.ledger_anomalies(Tables(spark, root).ledger, list_objects(spark, root))


def model_reply_health(spark: SparkSession, root: str) -> DataFrame:
    """Recorded model replies counted per model and outcome."""
    return QA.model_reply_health(Tables(spark, root).model_replies)
