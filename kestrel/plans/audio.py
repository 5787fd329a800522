"""Audio jobs: samples, frames, spectra, signal features and instrument
classification (Gaussian naive Bayes with stratified cross-validation, and
an entropy decision tree)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import bayes, evaluation, splits
from kestrel.operators import signals as ops
from kestrel.session import read_table, work_dir
from kestrel.sources.media import labeled_media_scan


def audio_files(spark: SparkSession, root: str) -> DataFrame:
    return labeled_media_scan(read_table(spark, root, "media_files"), kinds=("audio",), keep_content=True)


def clips(spark: SparkSession, root: str) -> DataFrame:
    return ops.decoded_clips(audio_files(spark, root))


def _spectra(spark: SparkSession, root: str) -> DataFrame:
    return ops.frame_spectra(ops.clip_frames(clips(spark, root).select("clip_id", "samples").checkpoint()))


def clip_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per mono sample of every decodable clip."""
    return ops.clip_samples(clips(spark, root))


def clip_frames(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive 512-sample frames of every clip, with their rms."""
    return ops.clip_frames(clips(spark, root))


def clip_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Magnitude and power of bins 0..256 of every frame."""
    return ops.clip_spectrum(_spectra(spark, root))


def time_domain_features(spark: SparkSession, root: str) -> DataFrame:
    """Per clip: rms, low-energy share, zero crossings and lpc1."""
    found = ops.time_domain_features(ops.stored_clips(audio_files(spark, root)))
    # Only files that cannot be decoded have no number of crossings.
    return found.where(F.col("zero_crossings").isNotNull()).select(
        "clip_id", "label", "rms", "zero_crossings", "lpc1", "low_energy")


def spectral_shape_features(spark: SparkSession, root: str) -> DataFrame:
    """Per clip: frame averages of centroid, rolloff, flux and variability."""
    return ops.spectral_shape_features(ops.stored_clips(audio_files(spark, root))).select(
        "clip_id", "centroid", "rolloff", "flux", "variability")


def spectral_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per clip: mean number of peaks in a frame's spectrum."""
    return ops.spectral_shape_features(ops.stored_clips(audio_files(spark, root))).select("clip_id", "peaks")


def spectral_moments_compactness(spark: SparkSession, root: str) -> DataFrame:
    return ops.spectral_moments_compactness(_spectra(spark, root))


def beat_features(spark: SparkSession, root: str) -> DataFrame:
    c = clips(spark, root).checkpoint()
    return ops.beat_features(ops.clip_frames(c), c)


def band_features(spark: SparkSession, root: str) -> DataFrame:
    """Per clip: mel cepstral coefficients and constant-Q band energies."""
    return ops.band_features(clips(spark, root))


def area_moments(spark: SparkSession, root: str) -> DataFrame:
    return ops.area_moments(_spectra(spark, root))


FEATURE_ORDER = ["zero_crossings", "flux", "rolloff", "low_energy", "peaks"]


def features_of(c: DataFrame) -> DataFrame:
    """``(clip_id, label, features)`` for clips with at least two frames."""
    feats = F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in FEATURE_ORDER])
    return ops.signal_features(c, FEATURE_ORDER, shortest=2 * ops.FRAME).select("clip_id", "label", feats.alias("features"))


def clip_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature vector per labelled clip with at least two frames."""
    return features_of(ops.stored_clips(audio_files(spark, root)))


def gaussian_nb(spark: SparkSession, root: str) -> DataFrame:
    """Per-class priors, means and variances of the clip features."""
    return bayes.fit_gaussian(clip_features(spark, root)).select("label", "j", "prior", "mean", "var")


def cross_validated(feats: DataFrame, k: int = 4) -> DataFrame:
    """Out-of-fold Gaussian naive Bayes predictions: ``(path, label, fold, prediction)``.

    Folds are positions within each label by path, mod k.  Every row is
    copied to the k − 1 folds it trains, so all k models are fitted in one
    grouped pass and each row is scored by the model of its own fold.
    """
    rows = splits.stratified_folds(feats.withColumnRenamed("clip_id", "path"), "label", "path", k)
    train = rows.select("label", "features", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))).alias("fold"))
    model = bayes.fit_gaussian(train, by=["fold"])
    scores = bayes.gaussian_scores(rows, model, key="path", by=["fold"])
    pred = bayes.predict_from_scores(scores, key="path")
    # A clip whose fold leaves no training rows has no model: NULL prediction.
    return rows.select("path", "label", "fold").join(pred, "path", "left")


def cross_validate(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Four-fold stratified cross-validation of Gaussian naive Bayes."""
    return cross_validated(clip_features(spark, root), k).select("path", "label", "fold", "prediction")


def fit_gaussian_classifier(rows: DataFrame) -> splits.Fitted:
    """Gaussian naive Bayes as a table of means and variances."""
    model = bayes.fit_gaussian(rows).checkpoint()

    def predict(new: DataFrame) -> DataFrame:
        return new.join(bayes.predict_from_scores(bayes.gaussian_scores(new, model)), "path", "left")

    return splits.Fitted(predict, lambda path: model.write.mode("errorifexists").parquet(path))


CLASSIFIERS = {
    "decision_tree": lambda rows: splits.fit_estimator(DecisionTreeClassifier(impurity="entropy", seed=1), rows),
    "gaussian_nb": fit_gaussian_classifier,
    "multinomial_nb": lambda rows: splits.fit_estimator(NaiveBayes(smoothing=1.0), rows),
}


def instrument_model_choice(spark: SparkSession, root: str, k: int = 4, path: str | None = None) -> DataFrame:
    """Out-of-fold predictions of three classifiers, with the one that is right most often marked.

    The chosen classifier is fitted on all clips and stored below ``path``, beside the
    confusion matrix of each classifier.
    """
    feats = clip_features(spark, root).withColumnRenamed("clip_id", "path")
    rows = splits.stratified_folds(feats, "label", "path", k).checkpoint()
    found = None
    for name, fit in CLASSIFIERS.items():
        own = splits.cross_validate(rows, fit, k).select(F.lit(name).alias("classifier"), "path", "label", "fold", "prediction")
        found = own if found is None else found.union(own)
    found = found.checkpoint()
    out = path or work_dir(spark, "instrument-model")
    (found.groupBy("classifier", "label", "prediction").agg(F.count("*").alias("n"))
     .write.mode("errorifexists").parquet(f"{out}/confusion"))
    right = {r[0]: r[1] for r in found.groupBy("classifier").agg(F.count_if(F.col("label") == F.col("prediction"))).collect()}
    best = min(right, key=lambda name: (-right[name], name), default=None)
    if best is not None:
        CLASSIFIERS[best](rows).save(f"{out}/{best}")
    return found.withColumn("chosen", F.col("classifier") == F.lit(best))


def linear_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The ten linear-prediction coefficients of every clip."""
    return ops.linear_prediction(clips(spark, root))


def decision_tree(spark: SparkSession, root: str, path: str | None = None, seed: int = 1) -> DataFrame:
    """Entropy decision tree fitted on the clip features; predictions and stored model."""
    feats = clip_features(spark, root).withColumn("fv", array_to_vector("features"))
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    tree = DecisionTreeClassifier(featuresCol="fv", labelCol="y", impurity="entropy", seed=seed)
    pipe = Pipeline(stages=[indexer, tree])
    model = pipe.fit(feats)
    names = IndexToString(inputCol="prediction", outputCol="predicted_label",
                          labels=model.stages[0].labels)
    model.write().save(path or work_dir(spark, "audio_tree"))
    out = names.transform(model.transform(feats))
    return out.select("clip_id", "label", F.col("predicted_label").alias("prediction"))


def audio_classification(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Cross-validated instrument predictions summarised as a confusion matrix
    with the overall accuracy."""
    pred = cross_validated(clip_features(spark, root), k).checkpoint()
    acc = evaluation.accuracy(pred).first()["accuracy"]
    return evaluation.confusion_matrix(pred).withColumn("accuracy", F.lit(acc))
