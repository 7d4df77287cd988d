"""The archive's queries, each a function of ``(spark, data_dir)``.

``data_dir`` holds the archive's tables as Parquet: ``mail_files`` (the
training tree's file listing), ``holdout_files`` (the testing tree),
``emails_prior`` (an earlier parse), ``stop_words``, ``lda_models`` and
``model_weights``.  Each function returns a lazy DataFrame, except where the
job must write a table, train a model or check a round trip first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from mailspark.functions.dates import parse_mail_date, utc_month
from mailspark.functions.headers import header_array
from mailspark.functions.text import decode_utf8, normalize_line_endings
from mailspark.operators import analytics, communities, duplicates, graph, mail, model_fit, neighbors, sketches, stored_models, text, threads, volume_changes
from mailspark.operators import topics as T
from mailspark.plans import tables, training
from mailspark.plans.tables import table
from mailspark.sources import fs, listing, models

# ---------------------------------------------------------------- inputs


def _decoded_tree(spark: SparkSession, d: str) -> DataFrame:
    return tables.current_tree(spark, d).select("path", decode_utf8(F.col("content")).alias("raw"))


def _training_tokens(spark: SparkSession, d: str, keep: tuple[str, ...] = ()) -> DataFrame:
    docs = tables.parsed_emails(spark, d).select("path", "message_id", *keep, F.col("body").alias("text"))
    return text.remove_stop_words(text.tokenize(docs))


_MODELS: dict[tuple, T.TopicModel] = {}


def trained_model(spark: SparkSession, d: str, settings: dict | None = None) -> T.TopicModel:
    """The 20-topic model of the training mail, saved below the work folder.

    Fits are deterministic for a given layout, so one fit per session and
    data folder is kept and reused by the queries that score with it.
    """
    key = (spark.sparkContext.applicationId, d, tuple(sorted((settings or {}).items())))
    if key not in _MODELS:
        model, _ = training.train_topic_model(tables.documents(spark, d), settings=settings)
        path = fs.work_dir(spark, "model")
        models.save_topic_model(model, path)
        loaded = models.load_topic_model(spark, path)
        loaded.path = path
        _MODELS[key] = loaded
    return _MODELS[key]


def clear_model_cache() -> None:
    _MODELS.clear()


# ---------------------------------------------------------------- files and parsing


def latest_file_version(spark: SparkSession, d: str) -> DataFrame:
    return listing.current_versions(tables.training_listing(spark, d), with_listings=True)


def normalize_line_endings_query(spark: SparkSession, d: str) -> DataFrame:
    return _decoded_tree(spark, d).select("path", normalize_line_endings(F.col("raw")).alias("raw"))


def path_attributes(spark: SparkSession, d: str) -> DataFrame:
    paths = tables.training_listing(spark, d).select("path").distinct()
    return mail.path_attributes(paths)


def split_header_body(spark: SparkSession, d: str) -> DataFrame:
    return mail.split_header_body(_decoded_tree(spark, d)).select("path", "header_block", "body")


def extract_headers(spark: SparkSession, d: str) -> DataFrame:
    return mail.extract_headers(mail.split_header_body(_decoded_tree(spark, d)))


def parse_emails(spark: SparkSession, d: str) -> DataFrame:
    return mail.parse_files(tables.current_tree(spark, d))


def project_messages(spark: SparkSession, d: str) -> DataFrame:
    return mail.project_messages(parse_emails(spark, d))


def assign_doc_ids(spark: SparkSession, d: str) -> DataFrame:
    return mail.assign_doc_ids(project_messages(spark, d)).select("path", "message_id", "text", "doc_id")


def parse_message_dates(spark: SparkSession, d: str) -> DataFrame:
    return tables.dated_emails(spark, d).select("path", "date", "sent_at", "utc_offset_minutes")


def validate_mail_files(spark: SparkSession, d: str) -> DataFrame:
    """The per-path report, written as a table and read back."""
    report = analytics.validate_mail_files(tables.training_listing(spark, d))
    out = fs.work_dir(spark, "validation")
    report.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def changed_since_prior(spark: SparkSession, d: str) -> DataFrame:
    return analytics.changed_since_prior(tables.emails(spark, d), table(spark, d, "emails_prior"))


# ---------------------------------------------------------------- archive analytics


def dedupe_by_message_id(spark: SparkSession, d: str) -> DataFrame:
    return duplicates.dedupe_by_message_id(tables.parsed_emails(spark, d))


def exact_duplicate_files(spark: SparkSession, d: str) -> DataFrame:
    return duplicates.exact_duplicate_files(tables.current_tree(spark, d))


def header_name_inventory(spark: SparkSession, d: str) -> DataFrame:
    split = mail.split_header_body(_decoded_tree(spark, d))
    return analytics.header_name_inventory(split.select(F.transform(header_array(F.col("header_block")), lambda h: h["name"]).alias("names")))


def mailbox_folder_counts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.mailbox_folder_counts(tables.emails(spark, d, keep=("length",)))


def messages_per_day(spark: SparkSession, d: str) -> DataFrame:
    return analytics.messages_per_day(tables.dated_emails(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return analytics.late_arrivals(tables.dated_emails(spark, d, keep=("modified",)))


def recipient_edges(spark: SparkSession, d: str) -> DataFrame:
    return analytics.recipient_edges(tables.parsed_emails(spark, d))


def top_correspondents(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_correspondents(tables.parsed_emails(spark, d))


def subject_threads(spark: SparkSession, d: str) -> DataFrame:
    return analytics.subject_threads(tables.dated_emails(spark, d))


def body_length_by_folder(spark: SparkSession, d: str) -> DataFrame:
    return analytics.body_length_by_folder(tables.parsed_emails(spark, d))


def non_ascii_share_by_mailbox(spark: SparkSession, d: str) -> DataFrame:
    return analytics.non_ascii_share_by_mailbox(tables.emails(spark, d, keep=("content",)))


def quoted_header_lines(spark: SparkSession, d: str) -> DataFrame:
    return analytics.quoted_header_lines(tables.parsed_emails(spark, d))


def sent_received_balance(spark: SparkSession, d: str) -> DataFrame:
    return analytics.sent_received_balance(tables.parsed_emails(spark, d))


def recipient_count_distribution(spark: SparkSession, d: str) -> DataFrame:
    return analytics.recipient_count_distribution(tables.parsed_emails(spark, d))


def busiest_days_per_mailbox(spark: SparkSession, d: str) -> DataFrame:
    return analytics.busiest_days_per_mailbox(tables.dated_emails(spark, d))


def address_components(spark: SparkSession, d: str) -> DataFrame:
    edges = recipient_edges(spark, d).select(F.col("sender").alias("src"), F.col("recipient").alias("dst"))
    comps = graph.component_sizes(graph.connected_components(edges))
    return comps.select(F.col("node").alias("address"), "component", "size")


def correspondence_rank(spark: SparkSession, d: str) -> DataFrame:
    """Who matters in the network of correspondence."""
    return graph.importance(recipient_edges(spark, d))


def _correspondence(spark: SparkSession, d: str) -> DataFrame:
    """Dated mail of the training and the discussion tree."""
    return tables.dated_emails(spark, d).unionByName(tables.dated_emails(spark, d, name="discussion_files"))


def sender_activity_sessions(spark: SparkSession, d: str, gap_hours: float = 24) -> DataFrame:
    """Bursts of each sender's mail over the training and the discussion tree."""
    return analytics.activity_sessions(_correspondence(spark, d), gap_hours)


def thread_reconstruction(spark: SparkSession, d: str) -> DataFrame:
    """Which message answers which, over the training and the discussion tree."""
    return threads.reply_links(_correspondence(spark, d))


def conversation_trees(spark: SparkSession, d: str) -> DataFrame:
    """Every message's place in its conversation, over the training and the discussion tree."""
    return threads.conversation_trees(_correspondence(spark, d))


def sender_volume_changes(spark: SparkSession, d: str, first_day: str = "1999-01-01", last_day: str = "2002-12-31", min_score: float = 6) -> DataFrame:
    """Days on which a sender's mail of the training and the discussion tree grew or fell for good."""
    return volume_changes.sender_volume_changes(_correspondence(spark, d), first_day, last_day, min_score)


def correspondence_communities(spark: SparkSession, d: str) -> DataFrame:
    """Groups of addresses that write to each other more than to others."""
    return communities.communities(recipient_edges(spark, d))


def reply_times(spark: SparkSession, d: str) -> DataFrame:
    """How many messages each person answered, and their median time to answer."""
    return threads.reply_times(thread_reconstruction(spark, d))


def approx_body_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    q = sketches.approx_quantiles(tables.parsed_emails(spark, d), "folder", F.length("body"))
    return q.select(
        "folder",
        F.col("n").alias("messages"),
        *[F.get("q", i).cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_terms(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_top_terms(_training_tokens(spark, d), 50)


def near_duplicate_messages(spark: SparkSession, d: str) -> DataFrame:
    docs = text.tokenize(tables.parsed_emails(spark, d).select("path", F.col("body").alias("text")))
    return duplicates.near_duplicate_pairs(docs)


# ---------------------------------------------------------------- text features


def tokenize_bodies(spark: SparkSession, d: str) -> DataFrame:
    docs = tables.parsed_emails(spark, d).select("path", F.col("body").alias("text"))
    return text.tokenize(docs).select("path", "tokens")


def remove_stop_words(spark: SparkSession, d: str) -> DataFrame:
    return _training_tokens(spark, d).select("path", "tokens")


def remove_listed_stop_words(spark: SparkSession, d: str, lists: tuple[str, ...] = ("english", "mail")) -> DataFrame:
    words = text.stop_words_from_table(table(spark, d, "stop_words"), lists)
    docs = text.tokenize(tables.parsed_emails(spark, d).select("path", F.col("body").alias("text")))
    return text.remove_stop_words(docs, words).select("path", "tokens")


def clean_stop_lists(spark: SparkSession, d: str) -> DataFrame:
    return text.clean_stop_lists(table(spark, d, "stop_words"))


def build_vocabulary(spark: SparkSession, d: str, size: int = 50) -> DataFrame:
    return text.build_vocabulary(_training_tokens(spark, d), size)


def _tokens_and_vocabulary(spark: SparkSession, d: str, size: int = 50) -> tuple[DataFrame, list[str]]:
    """The training tokens, parsed once and stored, and the vocabulary they give."""
    tokens = fs.written(_training_tokens(spark, d).select("path", "message_id", "tokens"), "training-tokens")
    return tokens, [r.term for r in text.build_vocabulary(tokens, size).collect()]


def count_vectorize(spark: SparkSession, d: str) -> DataFrame:
    return text.term_counts(text.count_vectorize(*_tokens_and_vocabulary(spark, d)))


def term_document_frequency(spark: SparkSession, d: str) -> DataFrame:
    return text.term_document_frequency(_training_tokens(spark, d))


def message_keywords(spark: SparkSession, d: str) -> DataFrame:
    """The five terms that best set each training message apart from the rest."""
    return text.document_keywords(_training_tokens(spark, d))


def vocabulary_phrases(spark: SparkSession, d: str) -> DataFrame:
    """The 50 pairs of neighbouring words that most surely belong together."""
    return text.vocabulary_phrases(tokenize_bodies(spark, d))


def vocabulary_by_folder(spark: SparkSession, d: str) -> DataFrame:
    return text.top_terms_per_group(_training_tokens(spark, d, keep=("folder",)), "folder", 10)


def empty_vector_messages(spark: SparkSession, d: str) -> DataFrame:
    return text.empty_vector_documents(*_tokens_and_vocabulary(spark, d))


def fit_text_features(spark: SparkSession, d: str) -> DataFrame:
    """Fit on the training mail, store the features, reload them and apply them to the holdout mail."""
    fitted = text.fit_text_features(tables.documents(spark, d))
    path = fs.work_dir(spark, "features")
    models.save_text_features(fitted, path)
    features = models.load_text_features(spark, path)
    vectors = features.transform(tables.documents(spark, d, "holdout_files"))
    counts = text.term_counts(vectors)
    return counts.join(F.broadcast(features.vocabulary_frame(spark).select("term_id", "term")), "term_id").select(
        "path", "term_id", "term", "term_count"
    )


# ---------------------------------------------------------------- topic models trained here


def train_topic_model(spark: SparkSession, d: str) -> DataFrame:
    return training.topic_words(trained_model(spark, d), 20)


def fit_lda_em(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(f"{trained_model(spark, d).path}/topics")


def save_topic_model(spark: SparkSession, d: str) -> DataFrame:
    model = trained_model(spark, d)
    settings = models.read_settings(spark, model.path)
    expected = {"k": 20, "max_iter": 50, "doc_concentration": 3.5, "topic_concentration": 1.1, "optimizer": "em", "seed": 42, "vocab_size": 50}
    wrong = {k: settings.get(k) for k, v in expected.items() if settings.get(k) != v}
    if wrong:
        raise AssertionError(f"saved settings read back differently: {wrong}")
    try:
        models.save_topic_model(model, model.path)
    except FileExistsError:
        pass
    else:
        raise AssertionError("saving over an existing model did not fail")
    return models.saved_vocabulary(spark, model.path)


def train_on_sent_folders(spark: SparkSession, d: str) -> DataFrame:
    # The folder is part of the path, so other mail is left out before versions are reduced.
    sent = listing.current_versions(listing.sent_folder_files(tables.training_listing(spark, d)))
    docs = mail.project_messages(mail.parse_files(sent))
    model, words = training.train_topic_model(docs, model_path=fs.work_dir(spark, "sent-model"))
    return words


def fit_lda_online(spark: SparkSession, d: str) -> DataFrame:
    settings = {"optimizer": "online", "doc_concentration": None, "topic_concentration": None}
    model, _ = training.train_topic_model(tables.documents(spark, d), settings=settings)
    return training.topic_words(model, 20)


def _holdout_docs(spark: SparkSession, d: str) -> DataFrame:
    return tables.documents(spark, d, "holdout_files")


def infer_topics(spark: SparkSession, d: str) -> DataFrame:
    model = trained_model(spark, d)
    return T.mixture_rows(training.score_documents(model, _holdout_docs(spark, d)))


def label_documents(spark: SparkSession, d: str) -> DataFrame:
    model = trained_model(spark, d)
    return training.label_with_model(model, _holdout_docs(spark, d))


def score_holdout_mail(spark: SparkSession, d: str) -> DataFrame:
    """Load the saved model, label the held-out mail and write the labels as a table."""
    model = training.load_model_for_scoring(spark, trained_model(spark, d).path)
    labels = training.label_with_model(model, _holdout_docs(spark, d), extra=("message_id",))
    out = fs.work_dir(spark, "labels")
    labels.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def holdout_perplexity(spark: SparkSession, d: str) -> DataFrame:
    row = training.perplexity(trained_model(spark, d), _holdout_docs(spark, d))
    return spark.createDataFrame([row], "documents long, tokens long, log_perplexity double")


def choose_topic_count(spark: SparkSession, d: str, ks: tuple[int, ...] = training.TOPIC_COUNTS) -> DataFrame:
    return training.compare_topic_counts(tables.documents(spark, d), _holdout_docs(spark, d), ks)[0]


def tune_topic_model(spark: SparkSession, d: str, ks: tuple[int, ...] = training.TOPIC_COUNTS) -> DataFrame:
    """Keep the model whose number of topics explains the held-out mail best."""
    return training.tune_topic_model(tables.documents(spark, d), _holdout_docs(spark, d), fs.work_dir(spark, "tuned-model"), fs.work_dir(spark, "comparison"), ks)


def topic_report(spark: SparkSession, d: str) -> DataFrame:
    """The trained model's topics, described by the training mail."""
    return training.describe_model(trained_model(spark, d), tables.documents(spark, d))


def check_model_fit(spark: SparkSession, d: str) -> DataFrame:
    """How well the saved model fits the held-out mail of each month, written as a table."""
    model = training.load_model_for_scoring(spark, trained_model(spark, d).path)
    arriving = tables.dated_emails(spark, d, name="holdout_files").select("sent_at", F.col("body").alias("text"))
    out = fs.work_dir(spark, "model-fit")
    model_fit.monthly_fit(model, tables.documents(spark, d), arriving).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _training_mixtures(spark: SparkSession, d: str, keep: tuple[str, ...] = ()) -> DataFrame:
    model = trained_model(spark, d)
    docs = tables.parsed_emails(spark, d).select("path", "message_id", *keep, F.col("body").alias("text"))
    return T.mixtures(model, model.features.transform(docs))


def label_training_mail(spark: SparkSession, d: str) -> DataFrame:
    return T.dominant_topic(_training_mixtures(spark, d)).select("path", "message_id", "topic", "probability")


def topic_mixture_by_mailbox(spark: SparkSession, d: str) -> DataFrame:
    # Messages without a topic are left out while averaging.  A filter on mixtures would
    # move down to the scan, and every message would be parsed and scored there once more.
    has_topic = F.array_max("mixture") > 0
    means = _training_mixtures(spark, d, keep=("user_name",)).groupBy("user_name").agg(
        F.count_if(has_topic).alias("documents"), model_fit.mean_mixture(trained_model(spark, d).k).alias("means")
    )
    rows = means.where("documents > 0").select("user_name", "documents", F.posexplode("means").alias("topic", "mean_probability"))
    return rows.select("user_name", F.col("topic").cast("int").alias("topic"), "documents", "mean_probability")


def dominant_topic_by_month(spark: SparkSession, d: str) -> DataFrame:
    labelled = T.dominant_topic(_training_mixtures(spark, d, keep=("date",)))
    month = utc_month(parse_mail_date(F.col("date"))["sent_at"])
    return labelled.groupBy(month.alias("month"), "topic").agg(F.count(F.lit(1)).alias("documents"))


def topic_share_by_folder(spark: SparkSession, d: str) -> DataFrame:
    labelled = T.dominant_topic(_training_mixtures(spark, d, keep=("folder",))).where(F.col("topic").isNotNull())
    per = labelled.groupBy("folder", "topic").agg(F.count(F.lit(1)).alias("documents"))
    total = F.sum("documents").over(Window.partitionBy("folder"))
    return per.select("folder", "topic", "documents", (F.col("documents") / total).alias("share"))


def similar_messages(spark: SparkSession, d: str, probes: int | None = None) -> DataFrame:
    """For each held-out message, the five training messages with the closest topic mixture.

    Both sides are scored by the one trained model; messages without any
    vocabulary term take no part.  Similarity is the cosine of the mixtures,
    ties go to the smaller training path.  With ``probes`` only so many cells
    of training messages are searched for each.
    """
    model = trained_model(spark, d)
    held = training.score_documents(model, _holdout_docs(spark, d))
    train = _training_mixtures(spark, d).select("path", "mixture")
    found = neighbors.nearest_by_cosine(held, train, k=5, probes=probes)
    return found.select(
        F.col("key").alias("path"), "rank", F.col("similar_key").alias("similar_path"), "similarity"
    )


def similar_messages_approx(spark: SparkSession, d: str, probes: int = 16) -> DataFrame:
    """As ``similar_messages``, but at least nine in ten rows are as similar as the exact ones."""
    return similar_messages(spark, d, probes)


# ---------------------------------------------------------------- stored models


def _stored(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, d, "lda_models"), table(spark, d, "model_weights")


def describe_topics(spark: SparkSession, d: str) -> DataFrame:
    return stored_models.describe_stored_topics(_stored(spark, d)[1], 20)


def topic_terms(spark: SparkSession, d: str) -> DataFrame:
    m, w = _stored(spark, d)
    return stored_models.stored_topic_terms(w, m, 20)


def term_home_topics(spark: SparkSession, d: str) -> DataFrame:
    m, w = _stored(spark, d)
    return stored_models.term_home_topics(w, m)


def topic_similarity(spark: SparkSession, d: str) -> DataFrame:
    return stored_models.topic_similarity(_stored(spark, d)[1])


def topic_alignment(spark: SparkSession, d: str) -> DataFrame:
    m, w = _stored(spark, d)
    return stored_models.topic_alignment(w, m)


def model_iteration_stats(spark: SparkSession, d: str) -> DataFrame:
    return stored_models.model_iteration_stats(_stored(spark, d)[0])


def load_topic_model(spark: SparkSession, d: str) -> DataFrame:
    m, w = _stored(spark, d)
    return stored_models.validate_models(m, w)


def score_with_saved_model(spark: SparkSession, d: str, model_id: int | None = None) -> DataFrame:
    m, w = _stored(spark, d)
    mid = model_id if model_id is not None else stored_models.default_model_id(m)
    lda, row = stored_models.materialize_stored_model(spark, m, w, mid, fs.work_dir(spark, f"stored-{mid}"))
    lists = [s.strip() for s in row["stop_list"].split(",") if s.strip()]
    words = text.stop_words_from_table(table(spark, d, "stop_words"), lists)
    features = text.TextFeatures(list(row["vocabulary"]), words)
    vectors = features.transform(_holdout_docs(spark, d))
    return T.mixture_rows(T.mixtures(lda, vectors))
