"""Make the package importable on executors that do not have it installed.

Functions handed to ``mapInPandas``, ``mapInArrow`` and the like are pickled
by reference, so the Python workers import this package. The package is sent
along once per Spark application, the way Spark ships any Python dependency;
workers then keep what a module caches between tasks.
"""

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark import SparkContext

_PACKAGE = Path(__file__).resolve().parent
_sent: set[str] = set()


def ensure() -> None:
    """Send the package to the executors of the running application (idempotent)."""
    context = SparkContext.getOrCreate()
    if context.applicationId in _sent:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{_PACKAGE.name}-"), f"{_PACKAGE.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(_PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(_PACKAGE.parent))
    context.addPyFile(archive)
    _sent.add(context.applicationId)
