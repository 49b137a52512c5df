import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sensorlens.kernels.wavelets import (
    GAUSSIAN_DERIVATIVE,
    MEXICAN_HAT,
    MORLET,
    FilterBank,
    resize,
)
from sensorlens.operators.scaling import min_max_scale
from tests.support import plain

FILTER_BANK = FilterBank(MORLET, range(1, 65))


def cwt(samples, filter_bank=FILTER_BANK):
    return filter_bank.transform(np.array([samples], float), 0, len(samples))[0]


def create_random_model(architecture):
    rng = np.random.default_rng(0)
    weights = architecture.initial_weights(1)
    return {
        name: tensor + rng.normal(0, 0.01, tensor.shape)
        for name, tensor in weights.items()
    }


@pytest.mark.parametrize(
    ("wavelet", "scale", "expected"),
    [
        (
            MORLET,
            1,
            [
                0.125818,
                0.002694,
                -0.001821,
                0.000006,
                0.000253,
                0.016463,
                -0.038813,
                -1.110809,
            ],
        ),
        (
            MORLET,
            2,
            [
                -0.063489,
                0.108656,
                -0.038571,
                -0.040286,
                -0.057524,
                0.630834,
                -1.505363,
                1.476522,
            ],
        ),
        (
            MORLET,
            4,
            [
                -0.437404,
                0.657513,
                1.242693,
                -0.179217,
                -2.216313,
                -1.513306,
                1.914347,
                3.380111,
            ],
        ),
        (MEXICAN_HAT, 1, [-0.789979]),
        (GAUSSIAN_DERIVATIVE, 1, [-1.239999]),
    ],
)
def test_ramp_coefficients_match_known_values(wavelet, scale, expected):
    assert cwt(range(1, 9), FilterBank(wavelet, [scale]))[
        0, : len(expected)
    ] == pytest.approx(expected, abs=1e-6)


def test_cwt_localizes_sine_in_scale_and_spike_in_time():
    samples = np.sin(2 * np.pi * np.arange(4320) / 20)
    assert np.square(cwt(samples)).sum(axis=1).argmax() + 1 == 16
    samples[1000] += 10
    assert abs(np.square(cwt(samples)[:2]).sum(axis=0).argmax() - 1000) <= 1


def test_constant_signal_produces_only_edge_effects():
    coefficients = cwt(np.ones(4320))
    assert np.abs(coefficients[:, 513:-513]).max() < 1e-12
    assert np.abs(coefficients).max() == pytest.approx(1.585586, abs=1e-6)


def test_large_spike_leaves_distant_coefficients_exactly_zero():
    assert not cwt([3e38, *[0] * 2000])[:, 514:].any()


def test_large_spike_preserves_precision_of_distant_coefficients():
    samples = np.append(3e38, np.random.default_rng(0).normal(size=6000))
    np.testing.assert_allclose(
        cwt(samples)[:, 514:], plain.transform([samples])[0, :, 514:], atol=1e-11
    )


@pytest.mark.parametrize(("spike", "length"), [(1e30, 100), (1e15, 100), (1e30, 3)])
def test_spike_at_zero_filter_tap_preserves_precision_of_neighbours(spike, length):
    samples = np.full(length, 30.0)
    scales = (1, 64, 128)
    samples[2] = spike
    expected = plain.transform([samples], "gaussian", scales)[0]
    np.testing.assert_allclose(
        cwt(samples, FilterBank(GAUSSIAN_DERIVATIVE, scales)),
        expected,
        rtol=1e-9,
        atol=1e-9,
    )


def test_small_coefficients_in_trailing_zeros_keep_relative_precision():
    samples = np.append(np.random.default_rng(0).uniform(100, 900, 300), np.zeros(700))
    np.testing.assert_allclose(
        cwt(samples), plain.transform([samples])[0], rtol=1e-6, atol=0
    )


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(1, 1100) | st.integers(4000, 10_000), st.data())
def test_transform_of_any_slice_matches_reference(length, data):
    start = data.draw(st.integers(0, length - 1))
    stop = data.draw(st.integers(start + 1, length))
    values = np.random.default_rng(length).normal(size=(2, length))
    expected = plain.transform(values)[..., start:stop]
    np.testing.assert_allclose(
        FILTER_BANK.transform(values, start, stop), expected, atol=1e-11
    )


@pytest.mark.parametrize("length", [1, 2, 63, 64, 65, 4320])
@pytest.mark.parametrize("nearest", [False, True])
def test_resize_leaves_no_time_bin_empty(length, nearest):
    assert resize(np.ones((1, length)), 0, length, 64, nearest)[0] == pytest.approx(
        np.ones(64)
    )
    assert np.array_equal(resize(np.eye(64), 0, 64, 64, nearest), np.eye(64))


def test_scales_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        FilterBank(MORLET, [0, 1])


def test_min_max_scale_does_not_clip_and_maps_constant_features_to_midpoint():
    assert min_max_scale(
        np.array([[5.0, 9, 0]]), np.array([1, 7, 2]), np.array([3, 7, 4])
    ).tolist() == [[2, 0.5, -1]]
