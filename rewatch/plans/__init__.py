"""Ready-to-run jobs: each takes ``(spark, path)`` where ``path`` is a catalogue
folder holding the twelve tables, loads it with the declared schemas and returns
the job's result DataFrame. Jobs with side effects write under an output folder
(by default a fresh folder under the session's checkpoint root)."""
