"""Readers for dump files and input tables, and scans that parse each feed's text into typed rows.

A scan takes dump files as rows of ``file_name``, ``received_at`` and ``content``. It returns every line or
entry with a ``verdict`` column holding 'ok' or the rejection reason. Rejected rows also keep the ``raw`` input.
Scans never shuffle: each file is parsed in the task that reads it, in time linear in its length.
"""

import sys

from pyspark import cloudpickle

# Pickle the file listing and reading code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
