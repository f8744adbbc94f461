"""Ready-made jobs over a folder of news tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (``news_archive``, ``tagged_news``, ``noun_lexicon``,
``stopword_list``), runs on the whole tables and returns a DataFrame.  Jobs
that store tables write them below ``storyloom.output.dir`` when that
setting is present, else below the shared checkpoint folder, and return
what they stored, read back.

Day-level jobs work on the articles of 2020-05-01 (``NEWS_DAY``), the
busiest news day of the archive; range jobs use the week around it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.functions import text as tx
from storyloom.operators import archive as ar
from storyloom.operators import clean as cl
from storyloom.operators import evaluate as ev
from storyloom.operators import features as fe
from storyloom.operators import kmeans as km
from storyloom.operators import network as nw
from storyloom.operators import project as pj
from storyloom.operators import related as rl
from storyloom.operators import seeding as se
from storyloom.operators import stories as st
from storyloom.operators import summary as su
from storyloom.operators import topics as tp
from storyloom.plans import prepare as pr
from storyloom.plans import summarize as sm
from storyloom.session import output_dir, spread
from storyloom.sources import sinks
from storyloom.sources import tables as tb

NEWS_DAY = "2020-05-01"
RANGE_START = "2020-04-27"
RANGE_END = "2020-05-03"
WEEKS_START = "2020-12-21"
WEEKS_END = "2021-01-03"
SAMPLE_SIZE = 200
N_CLUSTERS = 20
N_STARTS = 10
N_TOPICS = 10
N_SUBTOPICS = 3
MAX_ROUNDS = 300
SPHERICAL_SWEEP_ROUNDS = 50
SWEEP_KS = list(range(50, 1001, 50))
SILHOUETTE_SAMPLE = 10_000
PRUNE_FACTOR = 0.05
MAX_SIMILARITY = 0.5


# -- cleaning, one stage at a time ------------------------------------------

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tb.scan_archive(spark, folder)


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    return spread(_raw(spark, folder).select("id", "data", "titl"))


def _stage(spark: SparkSession, folder: str, upto: int) -> DataFrame:
    """id and content after the first ``upto`` cleaning stages."""
    raw = _bodies(spark, folder)
    c = tx.strip_text_prefix(F.col("data"))
    stages = [
        tx.strip_related_blocks,
        tx.drop_link_elements,
        tx.extract_html_text,
        tx.strip_bylines,
        tx.keep_letters,
    ]
    for fn in stages[: upto - 1]:
        c = fn(c)
    return raw.select("id", c.alias("content"))


def strip_text_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, 1)


def strip_text_prefix_legacy(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select("id", tx.strip_text_prefix_legacy(F.col("data")).alias("content"))


def strip_related_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, 2)


def drop_link_elements(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, 3)


def extract_html_text(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, 4)


def strip_bylines(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, 5)


def keep_letters(spark: SparkSession, folder: str) -> DataFrame:
    return _stage(spark, folder, 6)


def fallback_to_title(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_articles(_bodies(spark, folder), "data", "titl").select("id", "plain")


def clean_article_text(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_articles(_bodies(spark, folder), "data", "titl").select("id", "plain")


def extract_nouns_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = cl.clean_articles(_bodies(spark, folder), "data", "titl")
    return cl.extract_nouns(cleaned, tb.scan_lexicon(spark, folder)).select("id", "nouns")


def extract_nouns_without_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Each article's words without their particles, for want of a noun dictionary."""
    cleaned = cl.clean_articles(_bodies(spark, folder), "data", "titl")
    return cl.extract_nouns(cleaned).select("id", "nouns")


def find_missing_nouns(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the archive uses like nouns but the noun dictionary lacks."""
    cleaned = cl.clean_articles(_bodies(spark, folder), "data", "titl")
    return cl.missing_nouns(cleaned, tb.scan_lexicon(spark, folder))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    tagged = tb.scan_tagged(spark, folder).select("id", "nouns")
    return cl.remove_stopwords(tagged, tb.scan_stopwords(spark, folder))


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return cl.load_stopwords(tb.scan_stopwords(spark, folder))


def load_noun_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return cl.load_noun_lexicon(tb.scan_lexicon(spark, folder))


# -- parsing, periods and ordering ------------------------------------------

def parse_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ar.parse_archive(_raw(spark, folder))


def quarantine_bad_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    path = output_dir(spark, "quarantine")
    sinks.write_quarantine(ar.quarantine_rows(_raw(spark, folder)), path)
    return spark.read.parquet(path)


def articles_in_day_range(spark: SparkSession, folder: str) -> DataFrame:
    raw = ar.filter_raw_day_range(_raw(spark, folder), RANGE_START, RANGE_END)
    return ar.filter_day_range(ar.parse_archive(raw), RANGE_START, RANGE_END)


def distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    return ar.distinct_days(ar.parse_archive(_raw(spark, folder)))


def daily_periods(spark: SparkSession, folder: str) -> DataFrame:
    return ar.daily_periods(ar.parse_archive(_raw(spark, folder)))


def weekly_periods(spark: SparkSession, folder: str) -> DataFrame:
    return ar.weekly_periods(ar.parse_archive(_raw(spark, folder)))


def weekly_periods_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return ar.weekly_periods_legacy(ar.parse_archive(_raw(spark, folder)))


def assign_weekly_periods(spark: SparkSession, folder: str) -> DataFrame:
    articles = ar.parse_archive(_raw(spark, folder)).select("id", "day")
    return ar.assign_weekly_periods(articles).select("id", "day", "period_start", "period_end")


def order_articles_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return ar.order_articles_in_period(ar.parse_archive(_raw(spark, folder)))


def prepare_daily_corpus(spark: SparkSession, folder: str) -> DataFrame:
    path = output_dir(spark, "prepared")
    pr.prepare_corpus(_raw(spark, folder), tb.scan_lexicon(spark, folder), path,
                      output_dir(spark, "quarantine"), "day")
    return pr.stored_table(spark, path, pr.DAILY_COLUMNS)


def prepare_weekly_corpus(spark: SparkSession, folder: str) -> DataFrame:
    path = output_dir(spark, "prepared-weekly")
    pr.prepare_corpus(_raw(spark, folder), tb.scan_lexicon(spark, folder), path,
                      output_dir(spark, "quarantine-weekly"), "week")
    return pr.stored_table(spark, path, pr.WEEKLY_COLUMNS)


def rewrite_day_range(spark: SparkSession, folder: str) -> DataFrame:
    path = output_dir(spark, "prepared-rewrite")
    raw = _raw(spark, folder)
    lexicon = tb.scan_lexicon(spark, folder)
    pr.prepare_corpus(raw, lexicon, path, output_dir(spark, "quarantine-rewrite"), "day")
    pr.rewrite_day_range(raw, lexicon, path, RANGE_START, RANGE_END)
    return pr.stored_table(spark, path, ["id", "day", "period_start", "plain", "nouns"])


def rewrite_week_range(spark: SparkSession, folder: str) -> DataFrame:
    path = output_dir(spark, "prepared-week-rewrite")
    raw = _raw(spark, folder)
    lexicon = tb.scan_lexicon(spark, folder)
    pr.prepare_corpus(raw, lexicon, path, output_dir(spark, "quarantine-week-rewrite"), "week")
    pr.rewrite_week_range(raw, lexicon, path, WEEKS_START, WEEKS_END)
    return pr.stored_table(
        spark, path,
        ["id", "day", "period_start", "period_first", "period_last", "plain", "nouns"],
    )


def stream_prepare_daily_corpus(spark: SparkSession, folder: str) -> DataFrame:
    from storyloom.streaming.prepare import stream_prepare_daily

    path = output_dir(spark, "prepared-stream")
    # As a pattern, the path may name one file or a folder of files; a plain
    # path must be a folder.
    source = tb.table_path(folder, "news_archive").replace(".parquet", ".parque[t]")
    stream_prepare_daily(
        spark,
        source,
        tb.scan_lexicon(spark, folder),
        path,
        output_dir(spark, "quarantine-stream"),
        output_dir(spark, "stream-checkpoint"),
    )
    return pr.stored_table(spark, path, pr.DAILY_COLUMNS)


def load_day_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sm.load_day_sample(tb.scan_tagged(spark, folder), NEWS_DAY, SAMPLE_SIZE)


# -- tokens and weights over the whole corpus -------------------------------

def _corpus_articles(spark: SparkSession, folder: str) -> DataFrame:
    return fe.by_article(tb.scan_tagged(spark, folder).select("id", "date", "nouns"))


def tokenize_nouns(spark: SparkSession, folder: str) -> DataFrame:
    return fe.tokenize(spread(tb.scan_tagged(spark, folder).select("id", "nouns")))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fe.term_counts(_corpus_articles(spark, folder))


def ngram_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fe.ngram_counts(_corpus_articles(spark, folder))


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return fe.vocabulary(fe.term_counts(_corpus_articles(spark, folder)))


def l2_count_weights(spark: SparkSession, folder: str) -> DataFrame:
    return fe.l2_normalize(fe.term_counts(_corpus_articles(spark, folder)))


def _n_docs(articles: DataFrame) -> DataFrame:
    return articles.agg(F.count(F.lit(1)).alias("N"))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    arts = _corpus_articles(spark, folder)
    return fe.tfidf(fe.term_counts(arts), _n_docs(arts))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    arts = _corpus_articles(spark, folder)
    return fe.document_frequency(fe.term_counts(arts), _n_docs(arts))


def daily_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    arts = _corpus_articles(spark, folder).withColumn("day", F.to_date("date"))
    top = fe.top_terms(fe.term_counts(arts, by=["day"]), ["day"], 10)
    return top.select("day", "rank", "term", "count", "n_articles")


def weekly_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    arts = _corpus_articles(spark, folder).withColumn(
        "week_monday", F.trunc(F.to_date("date"), "week")
    )
    top = fe.top_terms(fe.term_counts(arts, by=["week_monday"]), ["week_monday"], 10)
    return top.select("week_monday", "rank", "term", "count")


def keyword_network(spark: SparkSession, folder: str) -> DataFrame:
    """The five terms that each term of the news is most strongly tied to."""
    arts = _corpus_articles(spark, folder)
    return nw.keyword_network(fe.term_counts(arts), _n_docs(arts))


# -- clustering one day ------------------------------------------------------

def _day(spark: SparkSession, folder: str, weighting: str = sm.COUNT) -> sm.Corpus:
    return sm.day_corpus(spark, folder, NEWS_DAY, weighting)


def _fixed(spark: SparkSession, folder: str):
    corpus = _day(spark, folder)
    return corpus, sm.cluster_fixed_seeds(corpus, N_CLUSTERS, km.EUCLIDEAN, MAX_ROUNDS)


def kmeans_fixed_seeds(spark: SparkSession, folder: str) -> DataFrame:
    _, clustering = _fixed(spark, folder)
    return clustering.assignments.select("id", "cluster", "distance")


def kmeans_single_round(spark: SparkSession, folder: str) -> DataFrame:
    corpus = _day(spark, folder)
    clustering = sm.cluster_fixed_seeds(corpus, N_CLUSTERS, km.EUCLIDEAN, rounds=1)
    return clustering.assignments.select("id", "cluster", "distance")


def spherical_kmeans_fixed_seeds(spark: SparkSession, folder: str) -> DataFrame:
    corpus = _day(spark, folder)
    clustering = sm.cluster_fixed_seeds(corpus, N_CLUSTERS, km.COSINE, MAX_ROUNDS)
    return clustering.assignments.select("id", "cluster", "distance")


def dissimilar_seeds(spark: SparkSession, folder: str) -> DataFrame:
    corpus = _day(spark, folder)
    return km.dissimilar_seeds(corpus.xv, corpus.dv, N_CLUSTERS, MAX_SIMILARITY)


def spherical_kmeans_pruned(spark: SparkSession, folder: str) -> DataFrame:
    corpus = _day(spark, folder)
    seeds = km.dissimilar_seeds(corpus.xv, corpus.dv, N_CLUSTERS, MAX_SIMILARITY)
    clustering = sm.cluster_fixed_seeds(corpus, N_CLUSTERS, km.COSINE, MAX_ROUNDS,
                                        prune=PRUNE_FACTOR, seeds=seeds.select("id", "cluster"))
    return clustering.assignments.select("id", "cluster", "distance")


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return su.cluster_centroids(corpus.xv, clustering.assignments)


def centroid_distances(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return ev.own_centroid_distances(corpus.xv, corpus.dv, clustering.assignments)


def clustering_inertia(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return ev.inertia(corpus.xv, corpus.dv, clustering.assignments)


def silhouette_exact(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return ev.silhouette(corpus.xv, corpus.dv, clustering.assignments)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    _, clustering = _fixed(spark, folder)
    return su.cluster_sizes(clustering.assignments)


def cluster_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return su.cluster_term_counts(corpus.counts, clustering.assignments)


def cluster_keywords(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return su.cluster_keywords(corpus.counts, clustering.assignments)


def cluster_topic_labels(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return su.cluster_topic_labels(corpus.weights, clustering.assignments)


def topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return su.topic_terms(corpus.weights, clustering.assignments)


def rank_cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return su.rank_members(corpus.articles, clustering.assignments)


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return su.cluster_members(corpus.articles, clustering.assignments, 0)


def attach_clusters(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    return sm.summarize(corpus, clustering)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _fixed(spark, folder)
    a = clustering.assignments
    return su.cluster_summary(
        a, su.cluster_keywords(corpus.counts, a), su.cluster_topic_labels(corpus.weights, a)
    )


def export_cluster_csv(spark: SparkSession, folder: str) -> DataFrame:
    summary = attach_clusters(spark, folder)
    path = output_dir(spark, "assignments-csv")
    sinks.export_assignments(summary, path)
    return sinks.read_assignments(spark, path)


def cluster_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = sinks.report_lines(attach_clusters(spark, folder))
    sinks.write_report(lines, output_dir(spark, "cluster-report"))
    return lines


def _summarize(spark: SparkSession, folder: str, metric: str, weighting: str) -> DataFrame:
    corpus = _day(spark, folder, weighting)
    name = f"summary-{metric}-{weighting}"
    return sm.summarize_news(
        corpus,
        N_CLUSTERS,
        metric,
        csv_path=output_dir(spark, name + "-csv"),
        report_path=output_dir(spark, name + "-report"),
        summary_path=output_dir(spark, name),
    )


def summarize_news_euclidean_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _summarize(spark, folder, km.EUCLIDEAN, sm.COUNT)


def summarize_news_euclidean_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return _summarize(spark, folder, km.EUCLIDEAN, sm.TFIDF)


def summarize_news_cosine_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _summarize(spark, folder, km.COSINE, sm.COUNT)


def summarize_news_cosine_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return _summarize(spark, folder, km.COSINE, sm.TFIDF)


def compare_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """How far the four ways to summarize a day agree on which articles belong together."""
    runs, names = None, []
    for weighting, label in ((sm.COUNT, "counts"), (sm.TFIDF, "tfidf")):
        corpus = _day(spark, folder, weighting)
        for metric in (km.EUCLIDEAN, km.COSINE):
            names.append(f"{metric}_{label}")
            found = sm.cluster_fixed_seeds(corpus, N_CLUSTERS, metric, MAX_ROUNDS).assignments
            found = found.select("id", F.col("cluster").alias(names[-1]))
            runs = found if runs is None else runs.join(found, "id")
    return ev.agreement(runs, names)


# -- projection -------------------------------------------------------------

def _pca(spark: SparkSession, folder: str):
    corpus = _day(spark, folder)
    return pj.pca(corpus.weights, corpus.dv.select("id"), 3)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    coords, _, _ = _pca(spark, folder)
    return coords.groupBy("id").agg(
        *[F.max(F.when(F.col("component") == i, F.col("v"))).alias(f"pc{i}") for i in (1, 2, 3)]
    )


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    _, variances, total = _pca(spark, folder)
    rows = [(i + 1, v, (v / total) if total > 0 else None) for i, v in enumerate(variances)]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")


# -- topics -------------------------------------------------------------------

def _corpus_topics(spark: SparkSession, folder: str) -> tp.TopicModel:
    counts = fe.term_counts(_corpus_articles(spark, folder)).withColumnRenamed("count", "weight")
    return tp.fit_topics(counts, N_TOPICS)


def lda_topics_unigram(spark: SparkSession, folder: str) -> DataFrame:
    """The seven heaviest terms of each of ten topics of the whole corpus."""
    return tp.topic_terms(_corpus_topics(spark, folder))


def discover_topics_lda(spark: SparkSession, folder: str) -> DataFrame:
    """The seven heaviest terms and term pairs of each of ten topics of a day."""
    day = sm.articles_of_day(tb.scan_tagged(spark, folder), NEWS_DAY)
    counts = fe.ngram_counts(fe.by_article(day.select("id", "nouns")))
    return tp.topic_terms(tp.fit_topics(counts.select("id", "term", F.col("count").alias("weight")), N_TOPICS))


def weekly_topic_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each week's news belongs to each of ten topics of the whole corpus."""
    weeks = _dated(spark, folder).select("id", F.trunc("day", "week").alias("week_monday"))
    return tp.topic_shares(_corpus_topics(spark, folder), weeks, "week_monday")


def story_subtopics(spark: SparkSession, folder: str) -> DataFrame:
    """Three topics within each of a day's stories, with their five heaviest terms."""
    corpus, clustering = _fixed(spark, folder)
    weights = corpus.weights.join(clustering.assignments.select("id", "cluster"), "id")
    return tp.topic_terms(tp.fit_topics(weights, N_SUBTOPICS, ["cluster"]), 5, ["cluster"])


# -- whole-corpus and per-day clustering --------------------------------------

def _corpus_clusters(spark: SparkSession, folder: str):
    corpus = sm.build_corpus(tb.scan_tagged(spark, folder).select("id", "date", "title", "nouns"))
    return corpus, sm.cluster_fixed_seeds(corpus, N_CLUSTERS, km.EUCLIDEAN, MAX_ROUNDS)


def corpus_story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    _, clustering = _corpus_clusters(spark, folder)
    return clustering.assignments.select("id", "cluster", "distance")


def spread_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Random starting articles for k-means over the whole corpus that lie far apart."""
    corpus = sm.build_corpus(tb.scan_tagged(spark, folder).select("id", "date", "title", "nouns"))
    return se.spread_seeds(corpus.xv, corpus.dv, N_CLUSTERS)


def silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    corpus, clustering = _corpus_clusters(spark, folder)
    sample = ev.sample_ids(corpus.dv, SILHOUETTE_SAMPLE)
    labels = clustering.assignments.select("id", F.array(F.col("cluster")).alias("labels"))
    scores = ev.silhouette_scores(corpus.xv, corpus.dv, labels, sample)
    return scores.agg(
        F.avg("score").alias("silhouette"), F.count(F.lit(1)).alias("n_sampled")
    )


def _daily_stories(articles: DataFrame):
    """Counts, weights and clusters of every day's articles (id, day, nouns)."""
    arts = fe.by_article(articles.select("id", "day", "nouns"))
    counts = fe.term_counts(arts, by=["day"]).persist(StorageLevel.MEMORY_AND_DISK)
    weights = fe.l2_normalize(counts, by=["day"])
    xv, dv = km.prepare_vectors(weights, arts.select("day", "id"), ["day"])
    per_day = arts.groupBy("day").agg(
        F.least(F.count(F.lit(1)), F.lit(N_CLUSTERS)).alias("k")
    )
    seeds = km.first_seeds(dv.join(km.maybe_broadcast_groups(per_day), "day"), "k", ["day"],
                           max_k=N_CLUSTERS)
    assignments = km.kmeans_in_groups(xv, dv, seeds, ["day"], km.EUCLIDEAN, MAX_ROUNDS)
    return counts, xv, km.materialize(assignments, "daily-story-assignments")


def _dated(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return tb.scan_tagged(spark, folder).select("id", F.to_date("date").alias("day"), *columns)


def daily_story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    counts, _, assignments = _daily_stories(_dated(spark, folder, "nouns"))
    keywords = su.cluster_keywords(counts, assignments, 5, by=["day"])
    return assignments.join(keywords, ["day", "cluster"], "left").select(
        "id", "day", "cluster", "distance", "keywords"
    )


def story_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every article's story, where stories go on from one day's clusters to the next."""
    _, weights, assignments = _daily_stories(_dated(spark, folder, "nouns"))
    return st.story_timeline(weights, assignments)


def story_chronicle(spark: SparkSession, folder: str) -> DataFrame:
    """Each story's course over the days: first report, sources, peak, end and keywords."""
    counts, weights, assignments = _daily_stories(_dated(spark, folder, "nouns"))
    timeline = km.materialize(st.story_timeline(weights, assignments), "story-timeline")
    return st.chronicle(tb.scan_tagged(spark, folder), timeline, counts)


def assign_archive_to_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive article with the story of its day that it fits best."""
    counts, story_weights, assignments = _daily_stories(_dated(spark, folder, "nouns"))
    articles = fe.by_article(prepare_daily_corpus(spark, folder).select("id", "day", "nouns"))
    weights = fe.l2_normalize(fe.term_counts(articles, by=["day"]), by=["day"])
    filed = st.nearest_stories(weights, articles, story_weights, assignments)
    keywords = su.cluster_keywords(counts, assignments, by=["day"])
    return filed.join(keywords, ["day", "cluster"], "left").select("id", "day", "cluster", "distance", "keywords")


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar articles of the past week for each article."""
    return rl.related_articles(tfidf_weights(spark, folder), tb.scan_tagged(spark, folder))


def source_story_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and source: its share of the articles, and the stories it covered."""
    _, _, assignments = _daily_stories(_dated(spark, folder, "nouns"))
    return st.source_coverage(_dated(spark, folder, "source"), assignments)


def daily_emerging_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms of each day that rose most against the week before."""
    arts = fe.by_article(_dated(spark, folder, "nouns"))
    return st.emerging_terms(fe.term_counts(arts, by=["day"]), arts)


def daily_news_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the raw archive, group each day into stories and store a digest by day."""
    articles = prepare_daily_corpus(spark, folder).select("id", "day", "title", "nouns")
    counts, weights, assignments = _daily_stories(articles)
    result = st.digest(
        articles,
        assignments,
        su.cluster_keywords(counts, assignments, by=["day"]),
        su.cluster_topic_labels(weights, assignments, by=["day"]),
    )
    # A new folder each time, so no earlier digest is replaced.
    path = output_dir(spark, f"news-digest-{uuid.uuid4().hex}")
    result.repartition("day").write.partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(result.columns)


def kmeans_best_of_ten(spark: SparkSession, folder: str) -> DataFrame:
    """The tightest of ten clusterings of a day, each from its own random articles."""
    corpus = _day(spark, folder)
    runs = F.explode(F.sequence(F.lit(0), F.lit(N_STARTS - 1))).alias("start")
    xv, dv = km.prepare_vectors(
        corpus.xv.select(runs, "id", "term", "weight"), corpus.dv.select(runs, "id"), ["start"]
    )
    seeds = km.first_seeds(dv, N_CLUSTERS, ["start"], order=F.xxhash64("id", "start"))
    found = km.materialize(
        km.kmeans_in_groups(xv, dv, seeds, ["start"], km.EUCLIDEAN, MAX_ROUNDS), "kmeans-starts"
    )
    inertia = found.groupBy("start").agg(F.sum(F.col("distance") ** 2).alias("inertia"))
    best = inertia.orderBy("inertia", "start").limit(1)
    return found.join(F.broadcast(best), "start", "left_semi").select("id", "cluster", "distance")


def _sweep(spark: SparkSession, folder: str, metric: str, max_iter: int) -> DataFrame:
    corpus = _day(spark, folder)
    n = corpus.dv.count()
    ks = [k for k in SWEEP_KS if k < n]
    schema = "k int, n_clusters int, inertia double, silhouette double"
    if not ks:
        return spark.createDataFrame([], schema)
    runs = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    x = corpus.xv.select(runs, "id", "term", "weight")
    xv, dv = km.prepare_vectors(x, corpus.dv.select(runs, "id"), ["k"])
    seeds = km.first_seeds(dv, "k", ["k"], order=F.xxhash64(F.col("id"), F.lit(7)), max_k=max(ks))
    a = km.materialize(km.kmeans_in_groups(xv, dv, seeds, ["k"], metric, max_iter),
                       "sweep-assignments")
    if metric == km.EUCLIDEAN:
        loss = F.sum(F.col("distance") ** 2)
    else:
        loss = F.sum("distance")
    scores = a.groupBy("k").agg(
        F.countDistinct("cluster").cast("int").alias("n_clusters"), loss.alias("inertia")
    )
    labels = a.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "cluster"))),
                    lambda s: s["cluster"]).alias("labels")
    )
    sil = ev.silhouette_scores(corpus.xv, corpus.dv, labels)
    run_k = spark.createDataFrame([(i, k) for i, k in enumerate(ks)], "run int, k int")
    per_k = sil.groupBy("run").agg(F.avg("score").alias("silhouette")).join(
        F.broadcast(run_k), "run"
    )
    return scores.join(per_k.select("k", "silhouette"), "k").select(
        F.col("k").cast("int"), "n_clusters", "inertia", "silhouette"
    )


def sweep_k_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    return _sweep(spark, folder, km.EUCLIDEAN, MAX_ROUNDS)


def sweep_k_spherical(spark: SparkSession, folder: str) -> DataFrame:
    return _sweep(spark, folder, km.COSINE, SPHERICAL_SWEEP_ROUNDS)

