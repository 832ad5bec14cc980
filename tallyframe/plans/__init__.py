"""The named analyses: one DataFrame function per job, plus a ``*_job``
wrapper that reads the job's tables from a data folder."""
