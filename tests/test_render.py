"""Float reports print the shortest float32 decimal in Java's layout."""

import numpy as np
import pytest

from tallyframe.functions.render import java_float_text


@pytest.mark.parametrize(
    "value, text",
    [
        (235.0, "235.0"),
        (39.632935, "39.632935"),
        (12345678.0, "1.2345678E7"),
        (10000000.0, "1.0E7"),
        (9999999.0, "9999999.0"),
        (0.001, "0.001"),
        (0.0001, "1.0E-4"),
        (-3.0, "-3.0"),
        (0.0, "0.0"),
        (None, "NaN"),
        (float("nan"), "NaN"),
        (float("inf"), "Infinity"),
        (16777217.0, "1.6777216E7"),
        (1.9543443, "1.9543443"),
    ],
)
def test_java_float_text(value, text):
    assert java_float_text(value) == text


def test_round_trips_through_float32():
    rng = np.random.default_rng(3)
    for v in np.concatenate([rng.uniform(-1e9, 1e9, 300), rng.uniform(-1, 1, 300), 10.0 ** rng.uniform(-8, 12, 300)]):
        text = java_float_text(float(v))
        assert np.float32(text.replace("E", "e")) == np.float32(v)
