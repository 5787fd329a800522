"""Topic classification of a labelled text corpus.

Files are labelled by their folder; terms are base forms without stop words;
weights are TF-IDF with the IDF fitted on training files; the classifier is
multinomial naive Bayes in long form.  The evaluation jobs split the labelled
files with a seeded hash, fit on one side and score the other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import bayes, evaluation, splits
from kestrel.operators import text as ops
from kestrel.session import read_table, work_dir
from kestrel.sources.corpus import labeled_text_scan as scan_files
from kestrel.sources.stages import lasting_dir, materialize

POSITIVE_TOPIC = "clinical"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return scan_files(read_table(spark, root, "corpus_files"))


def terms(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    words = read_table(spark, root, "word_lists")
    docs = documents(spark, root) if docs is None else docs
    return ops.corpus_terms(docs, ops.stop_words(words), ops.lemma_table(words))


def count_terms(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Term frequencies of ``docs``, stored because training and scoring both read them."""
    return ops.term_frequencies(terms(spark, root, docs)).checkpoint()


def fit_idf(tf: DataFrame, docs: DataFrame) -> DataFrame:
    """IDF over the labelled documents (empty ones count in N)."""
    train = docs.where(F.col("label").isNotNull()).select("path")
    return ops.fit_idf(tf.join(train, "path", "left_semi"), train.count())


def weighted(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """``(path, term, tf, idf, weight)`` for every file."""
    docs = documents(spark, root) if docs is None else docs
    tf = count_terms(spark, root, docs)
    return ops.tfidf(tf, fit_idf(tf, docs)).select("path", "term", "tf", "idf", "weight")


def labeled_text_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per corpus file with doc id, role and folder label."""
    return documents(spark, root)


def corpus_terms(spark: SparkSession, root: str) -> DataFrame:
    """Base-form terms of each file, without stop words or short tokens."""
    return terms(spark, root)


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each term in each file."""
    return ops.term_frequencies(terms(spark, root))


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of each term of each file; IDF from training files."""
    return weighted(spark, root)


def l2_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights scaled to unit length per file."""
    return ops.l2_normalize(weighted(spark, root)).select("path", "term", "weight")


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Distinct topic labels numbered alphabetically from 0."""
    return ops.label_index(documents(spark, root))


def naive_bayes_model(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes parameters over the labelled files."""
    docs = documents(spark, root)
    return bayes.fit_multinomial(docs.where(F.col("label").isNotNull()), weighted(spark, root, docs))


def train_test_split(spark: SparkSession, root: str, weights=(0.6, 0.4), seed: int = 11) -> DataFrame:
    """Seeded 60/40 hash split of the labelled files."""
    labelled = documents(spark, root).where(F.col("label").isNotNull()).select("path", "label")
    return splits.train_test_split(labelled, "path", weights, seed)


def naive_bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predictions on the test side of the split, from a model fitted on its train side."""
    docs = documents(spark, root)
    w = weighted(spark, root, docs).checkpoint()
    split = splits.train_test_split(docs.where(F.col("label").isNotNull()).select("path", "label"),
                                    "path")
    model = bayes.fit_multinomial(split.where(F.col("side") == "train"), w)
    test = split.where(F.col("side") == "test")
    scores = bayes.class_scores(test, w.join(test.select("path"), "path", "left_semi"), model)
    pred = bayes.predict_from_scores(scores, positive=POSITIVE_TOPIC)
    return test.select("path", "label").join(pred, "path").select(
        "path", "label", "prediction", f"p_{POSITIVE_TOPIC}")


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.accuracy(naive_bayes_predict(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.confusion_matrix(naive_bayes_predict(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.class_report(naive_bayes_predict(spark, root))


def binary_auc(spark: SparkSession, root: str) -> DataFrame:
    pred = naive_bayes_predict(spark, root)
    return evaluation.binary_auc(pred, F.col("label") == POSITIVE_TOPIC, f"p_{POSITIVE_TOPIC}")


def hashed_topic_classification(spark: SparkSession, root: str, num_features: int = 1 << 20,
                                path: str | None = None) -> DataFrame:
    """Topics of the test files from hashed term vectors, without a vocabulary; the model is stored."""
    docs = documents(spark, root)
    vectors = ops.hashed_frequencies(docs.select("doc_id", "path", "role", "label"), terms(spark, root, docs), num_features,
                                     output="counts").checkpoint()
    train = vectors.where(F.col("label").isNotNull())
    topics = StringIndexer(inputCol="label", outputCol="topic", stringOrderType="alphabetAsc").fit(train)
    model = Pipeline(stages=[IDF(inputCol="counts", outputCol="weights"),
                             NaiveBayes(featuresCol="weights", labelCol="topic", smoothing=1.0),
                             IndexToString(inputCol="prediction", outputCol="name", labels=topics.labels)]
                     ).fit(topics.transform(train))
    model.save(path or work_dir(spark, "hashed-topics"))
    return model.transform(vectors.where("role = 'test'")).select("doc_id", "path", F.col("name").alias("prediction"))


def save_topic_model(model: DataFrame, idf: DataFrame, path: str) -> None:
    """Store the class/term parameters and the IDF below ``path``."""
    model.write.mode("errorifexists").parquet(f"{path}/model")
    idf.write.mode("errorifexists").parquet(f"{path}/idf")


def load_topic_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/model"), spark.read.parquet(f"{path}/idf")


def predict_topics(model: DataFrame, idf: DataFrame, docs: DataFrame, tf: DataFrame) -> DataFrame:
    """``(doc_id, path, prediction)`` for ``docs`` with a stored model and IDF."""
    w = ops.tfidf(tf.join(docs.select("path"), "path", "left_semi"), idf)
    pred = bayes.predict_from_scores(bayes.class_scores(docs, w, model))
    return docs.select("doc_id", "path").join(pred, "path").select("doc_id", "path", "prediction")


def fit_topic_model(spark: SparkSession, root: str):
    """Fit IDF and model on the labelled files; returns docs, tf, idf, model."""
    docs = documents(spark, root)
    tf = count_terms(spark, root, docs)
    idf = fit_idf(tf, docs)
    train = docs.where(F.col("label").isNotNull())
    model = bayes.fit_multinomial(train, ops.tfidf(tf, idf))
    return docs, tf, idf, model


def topic_classification(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on labelled files, store the model, name the topic of each test file."""
    docs, tf, idf, model = fit_topic_model(spark, root)
    path = model_path or work_dir(spark, "topic_model")
    save_topic_model(model, idf, path)
    model, idf = load_topic_model(spark, path)
    return predict_topics(model, idf, docs.where(F.col("role") == "test"), tf)


def classifier_reload(spark: SparkSession, root: str) -> DataFrame:
    """Store the fitted model and IDF; a new session loads them and names the
    topics of the test files, which are stored beside the model."""
    path = work_dir(spark, "topic_model_reload")
    _, _, idf, model = fit_topic_model(spark, root)
    save_topic_model(model, idf, path)
    fresh = spark.newSession()
    docs = documents(fresh, root).where(F.col("role") == "test")
    topics = predict_topics(*load_topic_model(fresh, path), docs, count_terms(fresh, root, docs))
    topics.write.mode("errorifexists").parquet(f"{path}/predictions")
    return spark.read.parquet(f"{path}/predictions")


def stage_reuse(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """TF-IDF stored at ``path``, reused only if its write completed.

    The default path lasts as long as the input files stay as they are, so a
    later run finds what an earlier one stored.
    """
    path = path or lasting_dir(spark, "tfidf_stage", [read_table(spark, root, t) for t in ("corpus_files", "word_lists")])
    return materialize(spark, path, lambda: weighted(spark, root))


# DuckDB reference SQL.
_TRIM = "regexp_replace({0}, '^\\\\s+|\\\\s+$', '', 'g')"

_SCAN_SQL = """scan AS (
  SELECT path, string_split(path, '/')[-1] AS doc_id,
         CASE WHEN starts_with(path, '/corpus/training/') THEN 'train'
              WHEN starts_with(path, '/corpus/testing/') THEN 'test' END AS role,
         CASE WHEN starts_with(path, '/corpus/training/')
                   AND len(string_split(substr(path, 18), '/')) = 2
              THEN lower(string_split(substr(path, 18), '/')[1]) END AS label,
         content AS text
  FROM corpus_files)"""

LABELED_TEXT_SCAN_SQL = f"WITH {_SCAN_SQL} SELECT * FROM scan"

_TERMS_SQL = f"""{_SCAN_SQL},
toks0 AS (SELECT path, generate_subscripts(t, 1) AS pos, unnest(t) AS tok
          FROM (SELECT path, regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+') AS t FROM scan)),
toks AS (SELECT path, pos, lower(tok) AS tok FROM toks0),
lemmas AS (SELECT lower({_TRIM.format('word')}) AS form, min(lemma) AS lemma
           FROM word_lists WHERE list_name = 'lemma' GROUP BY 1),
stops AS (SELECT DISTINCT lower({_TRIM.format('word')}) AS term FROM word_lists
          WHERE list_name = 'stop'),
lemmatized AS (SELECT path, CAST(pos AS BIGINT) AS pos, coalesce(l.lemma, tok) AS term
               FROM toks LEFT JOIN lemmas l ON l.form = toks.tok),
terms AS (SELECT path, pos, term FROM lemmatized
          WHERE regexp_full_match(term, '\\p{{L}}+') AND length(term) >= 3
            AND term NOT IN (SELECT term FROM stops)),
tf AS (SELECT path, term, count(*) AS tf FROM terms GROUP BY path, term),
n_train AS (SELECT count(*) AS n FROM scan WHERE label IS NOT NULL),
dfs AS (SELECT term, count(DISTINCT path) AS df FROM tf JOIN scan USING (path)
        WHERE label IS NOT NULL GROUP BY term),
tfidf AS (SELECT tf.path, tf.term, tf.tf, ln((n + 1.0) / (df + 1.0)) AS idf,
                 tf.tf * ln((n + 1.0) / (df + 1.0)) AS weight
          FROM tf JOIN dfs USING (term), n_train)"""

CORPUS_TERMS_SQL = f"WITH {_TERMS_SQL} SELECT path, pos, term FROM terms"
TERM_FREQUENCIES_SQL = f"WITH {_TERMS_SQL} SELECT path, term, tf FROM tf"
TFIDF_SQL = f"WITH {_TERMS_SQL} SELECT path, term, tf, idf, weight FROM tfidf"

L2_TFIDF_SQL = f"""WITH {_TERMS_SQL},
norms AS (SELECT path, sqrt(sum(weight * weight)) AS norm FROM tfidf GROUP BY path)
SELECT path, term, CASE WHEN norm > 0 THEN weight / norm ELSE 0.0 END AS weight
FROM tfidf JOIN norms USING (path)
"""

LABEL_INDEX_SQL = f"""WITH {_SCAN_SQL}
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx, count(*) AS n_docs
FROM scan WHERE label IS NOT NULL GROUP BY label
"""

_SPLIT_SQL = """split AS (
  SELECT path, label,
         CASE WHEN ('0x' || substr(md5('11:' || path), 1, 8))::UBIGINT / 4294967296.0 < 0.6
              THEN 'train' ELSE 'test' END AS side
  FROM scan WHERE label IS NOT NULL)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {_SCAN_SQL}, {_SPLIT_SQL} SELECT path, label, side FROM split"


def _model_sql(train_view: str) -> str:
    """Multinomial model over the documents of ``train_view`` (path, label)."""
    return f"""
classes AS (SELECT label, count(*) AS n_c FROM {train_view} GROUP BY label),
sizes AS (SELECT sum(n_c) AS n_all, count(*) AS n_classes FROM classes),
rows AS (SELECT t.path, t.term, t.weight, d.label FROM tfidf t JOIN {train_view} d USING (path)),
vocab AS (SELECT DISTINCT term FROM rows),
vsize AS (SELECT count(*) AS d FROM vocab),
sums AS (SELECT label, term, sum(weight) AS w FROM rows GROUP BY label, term),
totals AS (SELECT label, sum(w) AS total FROM sums GROUP BY label),
model AS (
  SELECT c.label, v.term, ln((c.n_c + 1.0) / (n_all + n_classes * 1.0)) AS log_prior,
         ln((coalesce(s.w, 0) + 1.0) / (coalesce(t.total, 0) + d * 1.0)) AS log_likelihood
  FROM classes c CROSS JOIN vocab v CROSS JOIN sizes CROSS JOIN vsize
  LEFT JOIN sums s ON s.label = c.label AND s.term = v.term
  LEFT JOIN totals t ON t.label = c.label)"""


def _scores_sql(docs_view: str) -> str:
    """Class scores and predictions for the documents of ``docs_view`` (path)."""
    return f"""
priors AS (SELECT DISTINCT label, log_prior FROM model),
contrib AS (SELECT t.path, m.label, sum(t.weight * m.log_likelihood) AS s
            FROM tfidf t JOIN {docs_view} d USING (path) JOIN model m USING (term)
            GROUP BY t.path, m.label),
scores AS (SELECT d.path, p.label, p.log_prior + coalesce(c.s, 0) AS score
           FROM {docs_view} d CROSS JOIN priors p
           LEFT JOIN contrib c ON c.path = d.path AND c.label = p.label),
best AS (SELECT path, arg_min(label, [-score]) AS prediction, max(score) AS m FROM scores
         GROUP BY path),
soft AS (SELECT s.path, sum(exp(s.score - b.m)) AS denom,
                sum(CASE WHEN s.label = 'clinical' THEN exp(s.score - b.m) ELSE 0 END) AS num
         FROM scores s JOIN best b USING (path) GROUP BY s.path),
predictions AS (SELECT b.path, b.prediction, so.num / so.denom AS p_clinical
                FROM best b JOIN soft so USING (path))"""


NAIVE_BAYES_MODEL_SQL = f"""WITH {_TERMS_SQL},
train AS (SELECT path, label FROM scan WHERE label IS NOT NULL),
{_model_sql('train')}
SELECT label, term, log_prior, log_likelihood FROM model
"""

_PREDICT_SQL = f"""{_TERMS_SQL}, {_SPLIT_SQL},
train AS (SELECT path, label FROM split WHERE side = 'train'),
test AS (SELECT path, label FROM split WHERE side = 'test'),
{_model_sql('train')},
{_scores_sql('test')},
pred AS (SELECT t.path, t.label, p.prediction, p.p_clinical FROM test t JOIN predictions p USING (path))"""

NAIVE_BAYES_PREDICT_SQL = f"WITH {_PREDICT_SQL} SELECT path, label, prediction, p_clinical FROM pred"

ACCURACY_SQL = f"""WITH {_PREDICT_SQL}
SELECT count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM pred
"""

CONFUSION_MATRIX_SQL = f"""WITH {_PREDICT_SQL}
SELECT label AS actual, prediction AS predicted, count(*) AS n FROM pred GROUP BY ALL
"""

CLASS_REPORT_SQL = f"""WITH {_PREDICT_SQL},
labels AS (SELECT label FROM pred UNION SELECT prediction FROM pred),
counts AS (
  SELECT l.label,
         CAST(sum(CASE WHEN p.label = l.label AND p.prediction = l.label THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN p.label <> l.label AND p.prediction = l.label THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN p.label = l.label AND p.prediction <> l.label THEN 1 ELSE 0 END) AS BIGINT) AS fn,
         CAST(sum(CASE WHEN p.label <> l.label AND p.prediction <> l.label THEN 1 ELSE 0 END) AS BIGINT) AS tn
  FROM labels l CROSS JOIN pred p GROUP BY l.label),
rates AS (
  SELECT label, tp, fp, fn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
         CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr
  FROM counts)
SELECT label, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1, fpr
FROM rates
"""

BINARY_AUC_SQL = f"""WITH {_PREDICT_SQL},
per AS (SELECT p_clinical AS s, sum(CASE WHEN label = 'clinical' THEN 1 ELSE 0 END) AS pos,
               sum(CASE WHEN label = 'clinical' THEN 0 ELSE 1 END) AS neg
        FROM pred GROUP BY p_clinical),
cum AS (SELECT *, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM per),
pts AS (SELECT pos, neg, tp, fp, tp - pos AS tp0, fp - neg AS fp0, tp / (tp + fp) AS prec FROM cum),
pieces AS (SELECT pos, neg, neg * (tp + tp0) / 2.0 AS roc,
                  pos * (prec + CASE WHEN tp0 + fp0 > 0 THEN tp0 / (tp0 + fp0) ELSE prec END) / 2.0 AS pr
           FROM pts),
tot AS (SELECT sum(roc) AS roc, sum(pr) AS pr, sum(pos) AS p, sum(neg) AS n FROM pieces)
SELECT CASE WHEN p > 0 AND n > 0 THEN roc / (p * n) END AS roc_auc,
       CASE WHEN p > 0 AND n > 0 THEN pr / p END AS pr_auc
FROM tot
"""

TOPIC_CLASSIFICATION_SQL = f"""WITH {_TERMS_SQL},
train AS (SELECT path, label FROM scan WHERE label IS NOT NULL),
test AS (SELECT path FROM scan WHERE role = 'test'),
{_model_sql('train')},
{_scores_sql('test')}
SELECT s.doc_id, p.path, p.prediction FROM predictions p JOIN scan s USING (path)
"""
