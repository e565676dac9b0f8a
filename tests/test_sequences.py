"""Tests for standardisation, sequence windows and spectral features."""

import numpy as np
import pytest
from millwatch.operators.sequences import (
    BANDS,
    Scaler,
    WindowConfig,
    build_sequence_windows,
    compute_spectra,
)
from millwatch.operators.series import SeriesSpec
from millwatch.session import create_small_df
from tests.plant import at

SINGLE_SERIES_SPEC = SeriesSpec((), ("ts", "id"))


def make_series_df(spark, **columns):
    rows = [
        (at(index / 180), index, *row)
        for index, row in enumerate(zip(*columns.values()))
    ]
    return create_small_df(
        spark,
        rows,
        ", ".join(
            ["ts timestamp_ntz, id bigint", *(f"{name} double" for name in columns)]
        ),
    )


def test_constant_column_scales_to_zero(spark):
    df = make_series_df(spark, a=[1.0] * 3, b=[0.0, 1.0, 2.0])
    scaled = Scaler.fit(df, ["a", "b"]).transform(df).select("a", "b").collect()
    np.testing.assert_allclose(scaled, [(0, -(1.5**0.5)), (0, 0), (0, 1.5**0.5)])


@pytest.mark.parametrize("n, length, stride", [(100, 20, 1), (200, 45, 7), (10, 50, 1)])
def test_sequence_windows_follow_length_and_stride(either_way, n, length, stride):
    df = make_series_df(
        either_way, a=np.arange(n, dtype=float), b=-np.arange(n, dtype=float)
    )
    windows = sorted(
        build_sequence_windows(
            df, SINGLE_SERIES_SPEC, ["a", "b"], ["id"], WindowConfig(length, stride)
        ).collect()
    )
    spans = [range(end - length, end) for end in range(length, n + 1, stride)]
    assert windows == [(span[-1], span[0], [[x, -x] for x in span]) for span in spans]


def test_spectra_distinguish_oscillation_from_noise(either_way):
    steps = np.arange(300)
    rng = np.random.default_rng(0)
    loop = (
        50 + 0.02 * steps + 2 * np.sin(2 * np.pi * steps / 12) + rng.normal(0, 0.1, 300)
    )
    columns = {
        "loop": [None if step % 50 == 7 else value for step, value in enumerate(loop)],
        "noise": rng.normal(0, 1, 300),
        "stuck": [450.1] * 300,
        "absent": [None, 1.0] * 150,
    }
    spectra_pdf = compute_spectra(
        make_series_df(either_way, **columns), SINGLE_SERIES_SPEC, list(columns), ["id"]
    ).toPandas()
    loop, noise, stuck, absent = (
        spectra_pdf[spectra_pdf.sensor == name] for name in columns
    )
    assert sorted(loop.id) == [179, 209, 239, 269, 299]
    np.testing.assert_allclose(
        loop[["dominant_period_rows", "dominant_period_s", "dominant_amplitude"]],
        [[12, 240, 2]] * 5,
        0.05,
    )
    assert (
        (loop.peak_share > 0.9).all()
        and (loop.mid_band_share > 0.9).all()
        and (loop.spectral_entropy < 0.35).all()
    )
    assert (noise.peak_share < 0.3).all() and (noise.spectral_entropy > 0.8).all()
    np.testing.assert_allclose(noise[list(BANDS)].sum(axis=1), 1)
    assert (stuck.dominant_amplitude == 0).all()
    assert stuck.dominant_period_s.isna().all() and stuck.peak_share.isna().all()
    assert (
        absent.n_values.tolist() == [90] * 5 and absent.dominant_amplitude.isna().all()
    )
