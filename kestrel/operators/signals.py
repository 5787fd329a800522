"""Audio clip analytics: samples, frames, spectra and per-clip features.

A clip is decoded once into a mono sample array.  Frames are cut from that
array in the row, and each frame's spectrum is one FFT (a pandas UDF).
Loudness, spectral shape and band energies are averaged in the clip's row, where its
frames are transformed once; moments are grouped averages over a table of spectra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.media import linear_predictor, spectrum_magnitudes, wav_mono
from kestrel.functions.spectra import LOUDNESS, SHAPE, loudness, magnitudes, sample_values, shape_means, spectral_bands

FRAME = 512


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def decoded_clips(scan: DataFrame) -> DataFrame:
    """``(clip_id, label, sample_rate, samples)`` of decodable audio files,
    from a media scan that kept their ``content``."""
    return scan.where(F.col("kind") == "audio").select(
        F.col("path").alias("clip_id"), "label", "sample_rate",
        wav_mono(F.col("content")).alias("samples")).where(F.col("samples").isNotNull())


def stored_clips(scan: DataFrame) -> DataFrame:
    """``(clip_id, label, samples)`` of all audio files, from a media scan that kept their
    ``content``; the samples are the file's bytes, for ``signal_features`` to decode."""
    return scan.where(F.col("kind") == "audio").select(F.col("path").alias("clip_id"), "label", F.col("content").alias("samples"))


def clip_samples(clips: DataFrame) -> DataFrame:
    """``(clip_id, idx, amp)``: one row per mono sample."""
    return clips.select("clip_id", F.posexplode("samples").alias("idx", "amp")).select(
        "clip_id", F.col("idx").cast("long"), "amp")


def frame_arrays(samples: Column, size: int = FRAME) -> Column:
    """Consecutive full frames of ``size`` samples; a short tail is dropped."""
    n = (F.size(samples) / size).cast("int")
    frames = F.transform(F.sequence(F.lit(0), n - 1), lambda f: F.slice(samples, f * size + 1, size))
    return F.when(n > 0, frames).otherwise(F.array().cast("array<array<double>>"))


def clip_frames(clips: DataFrame, size: int = FRAME) -> DataFrame:
    """``(clip_id, frame, amps, rms)`` for every full frame."""
    frames = clips.where(F.size("samples") >= size).select(
        "clip_id", F.posexplode(frame_arrays(F.col("samples"), size)).alias("frame", "amps"))
    rms = F.sqrt(_sum(F.transform("amps", lambda v: v * v)) / F.size("amps"))
    return frames.select("clip_id", F.col("frame").cast("long"), "amps", rms.alias("rms"))


def frame_spectra(frames: DataFrame) -> DataFrame:
    """``(clip_id, frame, mags)``: DFT magnitudes of bins 0..N/2 per frame."""
    return frames.select("clip_id", "frame", spectrum_magnitudes(F.col("amps")).alias("mags"))


def clip_spectrum(spectra: DataFrame) -> DataFrame:
    """``(clip_id, frame, bin, mag, power)``: the long spectrum table."""
    return spectra.select("clip_id", "frame", F.posexplode("mags").alias("bin", "mag")).select(
        "clip_id", "frame", F.col("bin").cast("int"), "mag", (F.col("mag") * F.col("mag")).alias("power"))


def signal_features(clips: DataFrame, names: list[str], size: int = FRAME, rolloff_share: float = 0.85,
                    peak_floor: float = 0.1, shortest: int = 0) -> DataFrame:
    """``clips`` with the features ``names`` of ``LOUDNESS`` and ``SHAPE``, all from one pass over the samples.

    Clips with fewer samples than ``shortest`` are dropped.
    """
    def compute(x):
        found = dict(zip(LOUDNESS, loudness(x, size))) if set(names) & set(LOUDNESS) else {}
        if set(names) & set(SHAPE):
            found |= zip(SHAPE, shape_means(magnitudes(x, size), rolloff_share, peak_floor))
        return [found[name] for name in names]

    found = clips.withColumn("_found", sample_values(names, compute)(F.col("samples")))
    if shortest:
        found = found.where(F.col("_found.n_samples") >= shortest)
    kinds = {"zero_crossings": "long"}
    return found.select(*clips.columns, *[F.col(f"_found.{n}").cast(kinds.get(n, "double")).alias(n) for n in names])


def time_domain_features(clips: DataFrame, size: int = FRAME) -> DataFrame:
    """Per clip: rms, zero crossings, lpc1 = r1 / r0 and the low-energy share, beside
    the other columns of ``clips``; the samples are left out."""
    return signal_features(clips, LOUDNESS, size).drop("samples")


def linear_prediction(clips: DataFrame, order: int = 10) -> DataFrame:
    """``(clip_id, k, coef)``: how much the k-th sample back counts when the next one is
    predicted, for k = 1 to ``order``; NULL for a silent clip."""
    found = clips.select("clip_id", linear_predictor(order)(F.col("samples")).alias("found"))
    return found.select("clip_id", F.explode(F.sequence(F.lit(1), F.lit(order))).alias("k"), "found").select(
        "clip_id", "k", F.get("found", F.col("k") - 1).alias("coef"))


def spectral_shape_features(clips: DataFrame, size: int = FRAME, rolloff_share: float = 0.85,
                            peak_floor: float = 0.1) -> DataFrame:
    """``clips`` with frame averages of the spectrum: centroid (mean bin, weighted by power;
    silent frames have none), rolloff (where ``rolloff_share`` of the power is reached),
    flux (squared change from the frame before), variability (deviation of the magnitudes)
    and peaks (bins above both neighbours and ``peak_floor`` of the largest one).

    Clips without a full frame are dropped.  A value that no frame has is NULL.
    """
    return signal_features(clips, SHAPE, size, rolloff_share, peak_floor, shortest=size)


def spectral_moments_compactness(spectra: DataFrame) -> DataFrame:
    """Per clip, frame averages of spectral area (Σ power), the power-weighted
    bin mean, spread, skewness and kurtosis, and compactness: the summed
    distance of each bin's log magnitude from the mean of its 3-bin
    neighbourhood."""
    m = F.col("mags")
    p = F.transform(m, lambda v: v * v)
    s1 = spectra.select("clip_id", p.alias("_p"), F.size(m).alias("_nb"),
                        F.transform(m, lambda v: F.log(F.greatest(v, F.lit(1e-12)))).alias("_logm"))
    bins = F.sequence(F.lit(0), F.col("_nb") - 1)
    total = _sum(F.col("_p"))
    s2 = s1.select("clip_id", "_p", "_nb", "_logm", total.alias("area"),
                   F.try_divide(_sum(F.zip_with(bins, F.col("_p"), lambda b, v: b * v)), total).alias("_mu"))

    def central(k):
        return _sum(F.zip_with(bins, F.col("_p"), lambda b, v: F.pow(b - F.col("_mu"), F.lit(float(k))) * v)) \
            / F.col("area")

    logm = F.col("_logm")
    compact = _sum(F.transform(F.sequence(F.lit(2), F.col("_nb") - 1), lambda i: F.abs(
        F.element_at(logm, i) - (F.element_at(logm, i - 1) + F.element_at(logm, i) +
                                 F.element_at(logm, i + 1)) / 3.0)))
    ok = F.col("area") > 0
    s3 = s2.select("clip_id", "area", F.when(ok, F.col("_mu")).alias("mean"),
                   F.when(ok, central(2)).alias("spread"), F.when(ok, central(3)).alias("_m3"),
                   F.when(ok, central(4)).alias("_m4"), compact.alias("compactness"))
    s4 = s3.select(
        "clip_id", "area", "mean", "spread",
        F.when(F.col("spread") > 0, F.col("_m3") / F.pow("spread", 1.5)).alias("skewness"),
        F.when(F.col("spread") > 0, F.col("_m4") / (F.col("spread") * F.col("spread"))).alias("kurtosis"),
        "compactness")
    return s4.groupBy("clip_id").agg(*[F.avg(c).alias(c) for c in
                                       ["area", "mean", "spread", "skewness", "kurtosis", "compactness"]])


def beat_features(frames: DataFrame, clips: DataFrame, slowest_bpm: float = 10.0,
                  size: int = FRAME) -> DataFrame:
    """Per clip: beat histogram from the autocorrelation of frame loudness.

    Bin ``lag`` holds Σ_f rms_f · rms_(f+lag); it is labelled with the tempo
    60 · sample_rate / (size · lag) beats per minute.  The strongest beat is
    the tempo of the largest bin and the beat sum the total of all bins.
    Lags reach down to ``slowest_bpm``, so long recordings cost time in
    proportion to their length.
    The loudness series is one value per frame, collected per clip in frame
    order (a short array).
    """
    series = frames.groupBy("clip_id").agg(
        F.array_sort(F.collect_list(F.struct("frame", "rms"))).alias("_s"))
    r = F.transform("_s", lambda e: e["rms"])
    staged = series.join(clips.select("clip_id", "sample_rate"), "clip_id").select(
        "clip_id", "sample_rate", r.alias("_r"))
    n = F.size("_r")
    slowest = F.floor(F.lit(60.0 / (slowest_bpm * size)) * F.col("sample_rate")).cast("int")
    lags = F.sequence(F.lit(1), F.least(F.greatest(slowest, F.lit(1)), n - 1))
    hist = F.transform(lags, lambda lag: F.struct(
        (F.lit(60.0) * F.col("sample_rate") / (F.lit(size) * lag)).alias("bpm"),
        _sum(F.zip_with(F.slice(F.col("_r"), 1, n - lag), F.slice(F.col("_r"), lag + 1, n - lag),
                        lambda a, b: a * b)).alias("strength")))
    with_hist = staged.where(n >= 2).select("clip_id", hist.alias("histogram"))
    best = F.array_max(F.transform("histogram", lambda h: F.struct(h["strength"].alias("s"), h["bpm"].alias("b"))))
    return with_hist.select("clip_id", "histogram", best["b"].alias("strongest_beat"),
                            _sum(F.transform("histogram", lambda h: h["strength"])).alias("beat_sum"))


def band_features(clips: DataFrame, n_mels: int = 26, n_mfcc: int = 13, f_min: float = 62.5,
                  bands_per_octave: int = 2, size: int = FRAME) -> DataFrame:
    """``(clip_id, mfcc, constant_q)``: mean mel cepstral coefficients (cosine transform of
    the log energy of mel bands) and mean energies of bands that widen with frequency,
    from ``f_min`` up.

    Clips without a full frame are dropped; both lists are NULL without a sample rate.
    """
    bands = spectral_bands(size, n_mels, n_mfcc, f_min, bands_per_octave)
    found = clips.where(F.size("samples") >= size).select(
        "clip_id", bands(F.col("samples"), F.coalesce("sample_rate", F.lit(0))).alias("b"))
    return found.select("clip_id", "b.mfcc", "b.constant_q")


def area_moments(spectra: DataFrame) -> DataFrame:
    """Per clip: raw moments m_pq = Σ mag · frame^p · bin^q (p + q ≤ 2) of the
    frame-by-bin magnitude matrix, with the centroid and central moments."""
    m = F.col("mags")
    bins = F.sequence(F.lit(0), F.size(m) - 1)
    def power_sum(q):
        return _sum(F.zip_with(bins, m, lambda b, v: F.pow(b.cast("double"), F.lit(float(q))) * v))

    s = {q: power_sum(q) for q in (0, 1, 2)}
    f = F.col("frame").cast("double")
    per = spectra.select("clip_id", f.alias("_f"), s[0].alias("_s0"), s[1].alias("_s1"), s[2].alias("_s2"))
    agg = per.groupBy("clip_id").agg(
        F.sum("_s0").alias("m00"), F.sum(F.col("_f") * F.col("_s0")).alias("m10"),
        F.sum("_s1").alias("m01"), F.sum(F.col("_f") * F.col("_f") * F.col("_s0")).alias("m20"),
        F.sum(F.col("_f") * F.col("_s1")).alias("m11"), F.sum("_s2").alias("m02"))
    fc, bc = F.col("m10") / F.col("m00"), F.col("m01") / F.col("m00")
    ok = F.col("m00") > 0
    return agg.select("clip_id", "m00", "m10", "m01", "m20", "m11", "m02",
                      F.when(ok, fc).alias("frame_centroid"), F.when(ok, bc).alias("bin_centroid"),
                      F.when(ok, F.col("m20") - fc * F.col("m10")).alias("mu20"),
                      F.when(ok, F.col("m11") - fc * F.col("m01")).alias("mu11"),
                      F.when(ok, F.col("m02") - bc * F.col("m01")).alias("mu02"))
