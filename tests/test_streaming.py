"""Published results and document frequencies that are kept current."""

from __future__ import annotations

import re
import tempfile

import pytest
from folio.sources.versions import publish, read_version


def test_readers_get_the_newest_published_table(spark):
    path = tempfile.mkdtemp(prefix="folio-versions-")
    with pytest.raises(FileNotFoundError):
        read_version(spark, path)
    publish(spark.range(3), path, 1)
    old = read_version(spark, path)
    publish(spark.range(5), path, 2)
    assert (old.count(), read_version(spark, path).count()) == (3, 5)
    publish(spark.range(4), path, 2)  # a repeated run
    publish(spark.range(9), path, 1)  # a late one
    assert read_version(spark, path).count() == 4
