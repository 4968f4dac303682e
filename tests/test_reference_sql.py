"""Library jobs against the reference SQL stated beside them, at sf0.01."""

import pytest

from sparkwright.plans import  rentals, reviews
from tests.compare import assert_same_rows


def test_ordered_reports_keep_their_order(spark, sf_dir):
    assert_same_rows(rentals.films_per_category_job(spark, sf_dir),
                     rentals.FILMS_PER_CATEGORY_SQL, sf_dir, ordered=True)
    assert_same_rows(rentals.city_activity_job(spark, sf_dir), rentals.CITY_ACTIVITY_SQL, sf_dir,
                     ordered=True)
    assert_same_rows(reviews.clean_job(spark, sf_dir), reviews.CLEAN_SQL, sf_dir, ordered=True)
