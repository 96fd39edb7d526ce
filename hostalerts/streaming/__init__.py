"""The jobs on Structured Streaming.

Most jobs handle each micro-batch with the operators of the stored-table jobs.  What
one micro-batch must know of earlier ones, such as each key's newest values and each
topic partition's last offset, is a small table that it is handed (``handover``).
Windows therefore span micro-batches and restarts, and a repeated delivery is left
out without keeping every offset ever read.  Incidents that may still grow are handed on
too.  Only ``alert_runs_stream``, which serves sinks without micro-batch steps, keeps them
per key in the state store of ``applyInPandasWithState``.
"""
