"""End-to-end jobs: each takes a session and the folder of input tables.

A job reads the tables it needs, composes operators and returns the result
DataFrame.  Jobs that also write (sinks, stores, collections) put their output
in a new folder under the session's checkpoint root.  Where a job's result can
be stated in SQL, a constant named for what it computes sits beside the job.
"""
