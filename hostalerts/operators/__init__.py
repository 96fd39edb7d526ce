"""DataFrame -> DataFrame steps of the jobs.

* ``parse``         - host samples from message records, fallback and quarantine.
* ``lookup``        - threshold lookups as joins: latest, as-of, constant; the
  size check that decides a broadcast.
* ``count_window``  - per-key sliding count windows, hot keys split and repaired.
* ``alerts``        - breaches against the newest limit, alert records and JSON.
* ``ranking``       - global positions without a single-partition window.
* ``merge``         - the current-threshold table kept by bucketed upserts.
* ``external``      - per-record calls to a service, bounded and ordered.
* ``lookup_store``  - a bucketed key-value store in the shared folder for such calls.
* ``hooks``         - user functions over records and over count windows.
* ``words``         - word counts and lengths over text lines.
"""
