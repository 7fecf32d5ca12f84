"""Tests that jobs clean up intermediate data, leaving only operator results in scratch space."""

import pytest

from bronzeyard.plans import matching


@pytest.mark.parametrize(
    "job",
    [
        matching.duplicate_opportunity_clusters,
        matching.buyer_identity_clusters,
        matching.near_duplicate_opportunities,
    ],
)
def test_intermediate_data_is_cleaned_up(spark, odd_dir, tmp_path, monkeypatch, job):
    monkeypatch.setattr(
        "bronzeyard.core.scratch.shared_folder", lambda _: str(tmp_path)
    )
    assert job(spark, odd_dir).count()
    assert len(list(tmp_path.glob("bronzeyard/*/rows-*"))) <= 2
    assert not list(tmp_path.glob("bronzeyard/*/steps-*"))
