"""Shipping the package to executors."""

import os
import zipfile

from firmgraph import session


class _Context:
    """Stands in for a Spark context whose checkpoints lie on another store."""

    applicationId = "app-on-hdfs"
    added: list = []

    def addPyFile(self, path):
        assert os.path.isfile(path)
        self.added.append(path)


class _Session:
    sparkContext = _Context()


def test_archive_is_a_local_file_whatever_the_checkpoint_store():
    session.ship_package(_Session())
    session.ship_package(_Session())
    assert len(_Context.added) == 1
    assert "firmgraph/session.py" in zipfile.ZipFile(_Context.added[0]).namelist()
