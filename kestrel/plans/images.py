"""Image jobs: media scan, payload decoding, patch and gradient descriptors,
visual-word codebooks, histograms, naive Bayes and labelled export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.media import BASE64_LINE, pgm_info, pgm_pixels
from kestrel.operators import bayes, evaluation
from kestrel.operators import images as ops
from kestrel.operators.nearest import nearest_join
from kestrel.operators.text import label_index
from kestrel.session import read_table, work_dir
from kestrel.sources.media import labeled_media_scan as scan_media
from kestrel.sources.media import write_labeled_media


def media_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_files")


def labeled_media_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per media file with kind, label, split and decode facts."""
    return scan_media(media_files(spark, root))


def images(spark: SparkSession, root: str) -> DataFrame:
    files = media_files(spark, root)
    return ops.decoded_images(scan_media(files, kinds=("image",), keep_content=True))


def decode_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep base64 lines (alphabet, at most two '=' at the end, length a
    multiple of 4) and decode them into ``content``."""
    v = F.col(value)
    valid = (F.length(v) > 0) & v.rlike(BASE64_LINE) & (F.length(v) % 4 == 0)
    return lines.where(valid).withColumn("content", F.unbase64(v))


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that are base64 text, decoded to bytes."""
    feed = read_table(spark, root, "image_feed")
    return decode_lines(feed).select("line_no", "received_at", "content")


def camera_image_matches(spark: SparkSession, root: str) -> DataFrame:
    """The stored picture that looks most like each picture on the camera feed."""
    feed = decode_payloads(spark, root).withColumn("info", pgm_info("content")).where("info.decodable").select(
        "line_no", "info.width", "info.height", pgm_pixels("content").alias("vec"))
    stored = images(spark, root).select("path", "label", "width", "height", F.col("pixels").alias("vec"))
    found = nearest_join(feed, stored, "line_no", "path", kind=["width", "height"])
    labels = stored.select("path", "label")
    return found.join(labels, "path").select("line_no", "path", "label", "distance")


def patch_vectors(spark: SparkSession, root: str) -> DataFrame:
    """8 x 8 pixel patches of every decodable image as vectors."""
    return ops.patch_vectors(images(spark, root))


def image_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-orientation histograms of every 8 x 8 cell of every image."""
    return ops.gradient_descriptors(images(spark, root))


def fixed_codebook(spark: SparkSession, patches: DataFrame, imgs: DataFrame):
    """The patches of the decodable training image with the smallest path."""
    first = imgs.where(F.col("split") == "train").agg(F.min("path")).first()[0]
    cb = patches.where(F.col("path") == first).select(F.col("desc_id").alias("centre_id"), "vec")
    return ops.collect_codebook(cb)


def nearest(spark: SparkSession, root: str):
    imgs = images(spark, root).checkpoint()
    patches = ops.patch_vectors(imgs)
    centres = fixed_codebook(spark, patches, imgs)
    return imgs, ops.nearest_centre(patches, centres), centres


def nearest_centre(spark: SparkSession, root: str) -> DataFrame:
    """Closest fixed-codebook centre of every patch descriptor."""
    _, assigned, _ = nearest(spark, root)
    return assigned.select("path", "desc_id", "centre_id", "dist2")


def approx_visual_words(spark: SparkSession, root: str, n_probe: int = 2) -> DataFrame:
    """Centre assignment by inverted-file search over the fixed codebook."""
    imgs = images(spark, root).checkpoint()
    patches = ops.patch_vectors(imgs)
    centres = fixed_codebook(spark, patches, imgs)
    return ops.approx_nearest_centre(patches, centres, spark, n_probe=n_probe).select(
        "path", "desc_id", "centre_id", "dist2")


def bag_of_visual_words(spark: SparkSession, root: str) -> DataFrame:
    """Share of each image's descriptors nearest to each visual word."""
    imgs, assigned, _ = nearest(spark, root)
    return ops.bag_of_words(assigned, imgs.select("path", "label"))


def clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared distances to the nearest fixed-codebook centre."""
    _, assigned, _ = nearest(spark, root)
    return assigned.agg(F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("cost"))


def visual_codebook(spark: SparkSession, root: str, k: int = 400, max_iter: int = 20,
                    seed: int = 1, path: str | None = None) -> DataFrame:
    """k-means visual words over training-image patches; stored."""
    imgs = images(spark, root)
    train = ops.patch_vectors(imgs.where(F.col("split") == "train"))
    model, centres = ops.fit_codebook(train, k, max_iter, seed)
    out = path or work_dir(spark, "visual_codebook")
    model.write().save(f"{out}/kmeans")
    ops.centres_frame(spark, centres).write.mode("errorifexists").parquet(f"{out}/centres")
    return spark.read.parquet(f"{out}/centres")


def fit_image_bayes(bags: DataFrame, imgs: DataFrame, n_words: int, spark: SparkSession):
    train = imgs.where(F.col("split") == "train").select("path", "label")
    weights = bags.select("path", F.col("centre_id").alias("term"), F.col("share").alias("weight"))
    vocab = spark.range(n_words).select(F.col("id").cast("int").alias("term"))
    model = bayes.fit_multinomial(train, weights, vocabulary=vocab, vocabulary_size=n_words)
    return model, weights


def predict_images(model: DataFrame, weights: DataFrame, imgs: DataFrame) -> DataFrame:
    test = imgs.where(F.col("split") == "test").select("path", "label")
    scores = bayes.class_scores(test, weights.join(test.select("path"), "path", "left_semi"), model)
    pred = bayes.predict_from_scores(scores)
    return test.join(pred, "path").select("path", "label", "prediction")


def image_naive_bayes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Naive Bayes over visual-word histograms: fit on train, predict test."""
    imgs, assigned, centres = nearest(spark, root)
    bags = ops.bag_of_words(assigned)
    model, weights = fit_image_bayes(bags, imgs, len(centres), spark)
    out = path or work_dir(spark, "image_bayes")
    model.write.mode("errorifexists").parquet(out)
    return predict_images(spark.read.parquet(out), weights, imgs)


def histogram_text_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Histograms written as ``index,v1 ... v16 `` lines and read back.

    Each stored line is prefixed by the image path and a tab so the rows can
    be told apart when read back.
    """
    imgs, assigned, centres = nearest(spark, root)
    bags = ops.bag_of_words(assigned, imgs.select("path", "label"))
    dense = ops.dense_histograms(bags, len(centres))
    labels = label_index(bags.select("path", "label").distinct()).select("label", "idx")
    lines = (dense.join(bags.select("path", "label").distinct(), "path").join(labels, "label")
             .select(F.concat(F.col("path"), F.lit("\t"),
                              ops.vector_line(F.col("idx"), F.col("features"))).alias("value")))
    out = path or work_dir(spark, "histogram_text")
    lines.write.mode("errorifexists").text(out)
    back = spark.read.text(out).select(
        F.substring_index("value", "\t", 1).alias("path"),
        F.substring("value", F.instr("value", "\t") + 1, 1 << 30).alias("_line"))
    label, values = ops.parse_vector_line(F.col("_line"))
    return back.select("path", label.alias("label_idx"), values.alias("features"))


def labeled_media_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Image files stored by label folder; per-label count and bytes read back."""
    files = media_files(spark, root).where(F.col("path").startswith("/media/images/"))
    labelled = files.withColumn("label", F.element_at(F.split("path", "/"), -2))
    out = path or work_dir(spark, "labeled_media")
    write_labeled_media(labelled.select("path", "label", "length", "content"), out)
    back = spark.read.parquet(out)
    return back.groupBy("label").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def classify_by_words(spark: SparkSession, imgs: DataFrame, describe: Callable[[DataFrame], DataFrame],
                      path: str, k: int, seed: int) -> DataFrame:
    """``(path, label, prediction)`` of the test images.

    The descriptors of the training images are clustered into ``k`` visual words,
    and naive Bayes learns from each image's shares of words.  Words, model,
    predictions and the confusion matrix are stored below the new folder ``path``.
    """
    words, centres = ops.fit_codebook(describe(imgs.where(F.col("split") == "train")), k, 20, seed)
    bags = ops.bag_of_words(ops.assign_with_model(words, describe(imgs)))
    model, weights = fit_image_bayes(bags, imgs, len(centres), spark)
    words.write().save(f"{path}/words")
    model.write.mode("errorifexists").parquet(f"{path}/model")
    predict_images(spark.read.parquet(f"{path}/model"), weights, imgs).write.mode("errorifexists").parquet(
        f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    evaluation.confusion_matrix(predictions).write.mode("errorifexists").parquet(f"{path}/confusion")
    return predictions


def image_classification(spark: SparkSession, root: str, k: int = 400, seed: int = 1) -> DataFrame:
    """Patches -> k-means codebook -> histograms -> naive Bayes -> evaluation.

    Returns the confusion matrix of the test images with the overall accuracy.
    """
    pred = classify_by_words(spark, images(spark, root).checkpoint(), ops.patch_vectors,
                             work_dir(spark, "image_classification"), k, seed)
    acc = evaluation.accuracy(pred).first()["accuracy"]
    return evaluation.confusion_matrix(pred).withColumn("accuracy", F.lit(acc))


def image_gradient_classification(spark: SparkSession, root: str, k: int = 400, seed: int = 1,
                                  path: str | None = None) -> DataFrame:
    """Category of each test image, from the directions of its brightness gradients."""
    return classify_by_words(spark, images(spark, root).checkpoint(), ops.gradient_descriptors,
                             path or work_dir(spark, "gradient_classification"), k, seed)


DECODE_PAYLOADS_SQL = """
SELECT line_no, received_at, from_base64(value) AS content FROM image_feed
WHERE length(value) > 0 AND regexp_full_match(value, '[A-Za-z0-9+/]*={0,2}') AND length(value) % 4 = 0
"""
