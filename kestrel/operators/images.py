"""Image descriptors, visual-word codebooks and bag-of-visual-words histograms.

Images are decoded once into pixel arrays; patches and gradient histograms
are built with array expressions inside the row, so descriptor extraction
needs no shuffle.  A codebook is model-sized (k centres of a fixed length),
so it is passed into expressions as a literal and every descriptor is
matched against it in place, without a join.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.media import gradient_histograms, pgm_pixels

# Largest codebook (centres x length) accepted as an expression literal.
MAX_CODEBOOK_VALUES = 4_000_000


def decoded_images(scan: DataFrame) -> DataFrame:
    """``(path, label, split, width, height, pixels)`` of decodable images,
    from a media scan that kept their ``content``."""
    return scan.where((F.col("kind") == "image") & F.col("decodable")).select(
        "path", "label", "split", "width", "height", pgm_pixels(F.col("content")).alias("pixels"))


def _pixel(pixels: Column, width: Column, y: Column, x: Column) -> Column:
    return F.element_at(pixels, y * width + x + 1)


def patch_vectors(images: DataFrame, size: int = 8) -> DataFrame:
    """``(path, desc_id, vec)``: non-overlapping size x size patches, row-major,
    pixel values divided by 255."""
    w, h, pix = F.col("width"), F.col("height"), F.col("pixels")
    gx = F.greatest((w / size).cast("int"), F.lit(1))
    n = (w / size).cast("int") * (h / size).cast("int")

    def patch(p):
        py, px = (p / gx).cast("int"), p % gx
        return F.transform(F.sequence(F.lit(0), F.lit(size * size - 1)), lambda k: _pixel(
            pix, w, py * size + (k / size).cast("int"), px * size + k % size) / 255.0)

    patches = F.transform(F.sequence(F.lit(0), n - 1), patch)
    return images.where(n > 0).select("path", F.posexplode(patches).alias("desc_id", "vec")).select(
        "path", F.col("desc_id").cast("int"), "vec")


def gradient_descriptors(images: DataFrame) -> DataFrame:
    """``(path, desc_id, vec)``: per 8 x 8 cell, a histogram of gradient
    orientation (unsigned, 8 bins over 0..pi) weighted by gradient magnitude,
    scaled to unit length (after Dalal and Triggs 2005).

    One NumPy pass per image inside an Arrow-batched UDF; the descriptors
    are then exploded into rows.
    """
    cells = gradient_histograms(F.col("pixels"), F.col("width"), F.col("height"))
    return images.select("path", F.posexplode(cells).alias("desc_id", "vec")).select(
        "path", F.col("desc_id").cast("int"), "vec")


def codebook_literal(centres: list[tuple[int, list[float]]]) -> Column:
    """Array literal of ``struct(id, c)`` centres, after a size check."""
    total = sum(len(c) for _, c in centres)
    if total > MAX_CODEBOOK_VALUES:
        raise ValueError("codebook too large for an in-expression literal")
    ids = [int(i) for i, _ in centres]
    vecs = [[float(v) for v in c] for _, c in centres]
    return F.arrays_zip(F.lit(ids).alias("id"), F.lit(vecs).alias("c"))


def collect_codebook(codebook: DataFrame, id_col: str = "centre_id", vec: str = "vec"):
    """Read a (model-sized) codebook table to the driver, ordered by id."""
    rows = codebook.select(id_col, vec).orderBy(id_col).collect()
    return [(r[0], list(r[1])) for r in rows]


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def nearest_centre(desc: DataFrame, centres: list[tuple[int, list[float]]],
                   vec: str = "vec") -> DataFrame:
    """Adds ``centre_id`` and ``dist2`` of the closest centre (ties to the smaller id)."""
    cb = codebook_literal(centres)
    best = F.array_min(F.transform(cb, lambda c: F.struct(
        squared_distance(F.col(vec), c["c"]).alias("d"), c["id"].alias("id"))))
    return (desc.withColumn("_best", best)
            .withColumn("centre_id", F.col("_best.id").cast("int"))
            .withColumn("dist2", F.col("_best.d")).drop("_best"))


def coarse_groups(centres: list[tuple[int, list[float]]], n_groups: int, spark, seed: int = 7):
    """Cluster the centres themselves into ``n_groups`` coarse cells (k-means)."""
    df = spark.createDataFrame([(i, c) for i, c in centres], "id int, c array<double>")
    model = KMeans(k=n_groups, seed=seed, maxIter=20, featuresCol="f").fit(
        df.withColumn("f", array_to_vector("c")))
    assigned = model.transform(df.withColumn("f", array_to_vector("c"))).select("id", "prediction")
    groups = {r[0]: int(r[1]) for r in assigned.collect()}
    coarse = [(g, [float(v) for v in c]) for g, c in enumerate(model.clusterCenters())]
    return groups, coarse


def approx_nearest_centre(desc: DataFrame, centres: list[tuple[int, list[float]]], spark,
                          n_groups: int | None = None, n_probe: int = 2, slack: float = 1.1,
                          vec: str = "vec") -> DataFrame:
    """Approximate nearest centre by an inverted-file search with a bound.

    Centres are clustered into coarse cells.  Each descriptor is compared
    with the centres of its ``n_probe`` nearest cells; then any other cell
    whose lower bound (distance to the cell centre minus the cell radius,
    squared) is below best / ``slack`` is searched too.  The returned squared
    distance is exact and at most ``slack`` times the true nearest one.  All
    of it runs in the row against the codebook literal, without a join.
    """
    k = len(centres)
    n_groups = min(n_groups or max(1, int(math.ceil(math.sqrt(k)))), k)
    groups, coarse = coarse_groups(centres, n_groups, spark)
    members = {g: [] for g, _ in coarse}
    for i, c in centres:
        members[groups[i]].append((i, c))
    radius = {g: max((math.dist(c, coarse[g][1]) for _, c in members[g]), default=0.0) for g, _ in coarse}
    cells = F.arrays_zip(F.lit([g for g, _ in coarse]).alias("g"),
                         F.lit([c for _, c in coarse]).alias("c"),
                         F.lit([radius[g] for g, _ in coarse]).alias("r"))
    member_lists = F.lit([[float(i) for i, _ in members[g]] for g, _ in coarse])
    member_vecs = F.lit([[c for _, c in members[g]] or [[0.0]] for g, _ in coarse])

    def search(cell_ids):
        cand = F.flatten(F.transform(cell_ids, lambda g: F.arrays_zip(
            F.element_at(member_lists, g + 1).alias("id"), F.element_at(member_vecs, g + 1).alias("c"))))
        return F.array_min(F.transform(cand, lambda m: F.struct(
            squared_distance(F.col(vec), m["c"]).alias("d"), m["id"].cast("int").alias("id"))))

    probe = min(n_probe, len(coarse))
    ranked = F.array_sort(F.transform(cells, lambda c: F.struct(
        squared_distance(F.col(vec), c["c"]).alias("d"), c["g"].alias("g"), c["r"].alias("r"))))
    staged = desc.withColumn("_cells", ranked)
    staged = staged.withColumn("_b1", search(F.transform(F.slice("_cells", 1, probe), lambda c: c["g"])))
    rest = F.slice(F.col("_cells"), probe + 1, max(len(coarse) - probe, 1)) if len(coarse) > probe \
        else F.array().cast("array<struct<d:double,g:int,r:double>>")
    lower = F.filter(rest, lambda c: F.pow(F.greatest(F.sqrt(c["d"]) - c["r"], F.lit(0.0)), 2)
                     * slack < F.col("_b1")["d"])
    staged = staged.withColumn("_extra", F.transform(lower, lambda c: c["g"]))
    best = F.when(F.size("_extra") > 0, F.least(F.col("_b1"), search(F.col("_extra")))).otherwise(F.col("_b1"))
    return (staged.withColumn("_best", best)
            .select(*[c for c in desc.columns if c != vec],
                    F.col("_best.id").alias("centre_id"), F.col("_best.d").alias("dist2")))


def bag_of_words(assigned: DataFrame, labels: DataFrame | None = None,
                 key: str = "path") -> DataFrame:
    """``(key, centre_id, share)``: share of each image's descriptors per word."""
    counts = assigned.groupBy(key, "centre_id").agg(F.count(F.lit(1)).alias("_c"))
    total = F.sum("_c").over(Window.partitionBy(key))
    out = counts.select(key, "centre_id", (F.col("_c") / total).alias("share"))
    if labels is not None:
        out = out.join(labels, key).select(key, "label", "centre_id", "share")
    return out


def fit_codebook(desc: DataFrame, k: int = 400, max_iter: int = 20, seed: int = 1,
                 vec: str = "vec"):
    """k-means codebook: ``(model, centres)`` with k' = min(k, distinct descriptors)."""
    distinct = desc.select(vec).distinct().count()
    kk = max(1, min(k, distinct))
    feats = desc.select(array_to_vector(F.col(vec)).alias("features"))
    model = KMeans(k=kk, maxIter=max_iter, seed=seed, initMode="k-means||").fit(feats)
    centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return model, centres


def assign_with_model(model, desc: DataFrame, vec: str = "vec") -> DataFrame:
    """Adds ``centre_id``: the nearest centre of a fitted k-means model.

    Uses the model's own JVM-side distance search (ties to the smaller id).
    """
    feats = desc.withColumn("_f", array_to_vector(F.col(vec)))
    out = model.setFeaturesCol("_f").setPredictionCol("centre_id").transform(feats)
    return out.withColumn("centre_id", F.col("centre_id").cast("int")).drop("_f")


def centres_frame(spark, centres: list[tuple[int, list[float]]]) -> DataFrame:
    return spark.createDataFrame(centres, "centre_id int, vec array<double>")


def dense_histograms(bags: DataFrame, size: int, key: str = "path") -> DataFrame:
    """``(key, features)``: shares as a dense array of ``size`` (missing centres 0)."""
    m = bags.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("centre_id", "share"))).alias("_m"))
    feats = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return m.select(key, feats.alias("features"))


def vector_line(label_idx: Column, features: Column) -> Column:
    """``index,v1 v2 ... vn `` with a trailing space."""
    return F.concat(label_idx.cast("string"), F.lit(","),
                    F.array_join(F.transform(features, lambda v: v.cast("string")), " "), F.lit(" "))


def parse_vector_line(line: Column) -> tuple[Column, Column]:
    """``(label, features)`` of a vector line; empty pieces are dropped."""
    label = F.substring_index(line, ",", 1).cast("double")
    rest = F.substring(line, F.instr(line, ",") + 1, 1 << 30)
    values = F.transform(F.filter(F.split(rest, " "), lambda s: s != ""), lambda s: s.cast("double"))
    return label, values

