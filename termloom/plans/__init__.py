"""Batch jobs: operators wired to the tables of a folder.

Every job takes a session and ``data_dir``, the folder with its input tables, and returns its
result. A job that stores tables also takes ``output_dir``, which may be ``data_dir`` itself to
update the tables in place. Without one, they last until the application ends. A job that changes
a table continues from the output folder's version of it, if there is one.
"""

from datetime import datetime

# The time, in UTC, that jobs stamp on their output unless they are given one. It is fixed so that
# a rerun gives the same rows. The command line passes the current time.
DEFAULT_JOB_TIME = datetime(2026, 1, 1)
