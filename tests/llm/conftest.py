"""The shared session for the tests of this folder."""

from tests.conftest import small_dir, spark

__all__ = ["small_dir", "spark"]
