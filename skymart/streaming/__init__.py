"""Structured Streaming loads and reports over incoming files.

Flights can be reported weeks late and must still be included, so these jobs do not use watermarks. Each ``*_job``
function defines a job that ``StreamJob.start`` runs on an input directory. Each ``stream_*`` query replays a full
table through that job and returns the stored output.
"""
