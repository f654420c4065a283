"""Makes the shared fixtures available to all tests."""

from tests.support.fixtures import (
    data_dir,
    empty_dir,
    rough_dir,
    sample_dir,
    set_conf,
    spark,
)

__all__ = ["data_dir", "empty_dir", "rough_dir", "sample_dir", "set_conf", "spark"]
