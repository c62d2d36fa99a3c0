import numpy as np

from manyfit.learning.shards import is_sampled, random_bits, hash_uniform


def test_dropout_mask_matches_thresholded_uniform_draws():
    row_nos, units = np.arange(-50, 50), np.arange(96)
    draws = hash_uniform(7, 3, row_nos[:, None], units)
    # When the keep probability is very close to a draw, only the lower half of the bits distinguishes them.
    for keep_prob in (0.1, 0.8, *draws[0, :20], *(draws[0, :20] + 2.0**-52)):
        assert (
            is_sampled(keep_prob, random_bits(7, 3, row_nos), units)
            == (draws < keep_prob)
        ).all()
