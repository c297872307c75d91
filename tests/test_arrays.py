import numpy as np

from fleetpulse.functions.arrays import temperature_softmax


def test_softmax_takes_every_logarithm_once(spark):
    # Made-up probabilities.
    p = [0.5, 0.2, 0.0, 0.2, 0.1]
    df = spark.createDataFrame([(p, 2.0)], "p array<double>, t double")
    q = df.select(temperature_softmax("p", "t"))
    e = np.exp(np.log(np.maximum(p, 1e-10)) / 2)
    assert np.allclose(q.first()[0], e / e.sum(), atol=1e-12)
    text = q.columns[0].lower()   # what is computed, written out
    assert text.count("greatest(") == 2 and text.count("exp(") == 1
