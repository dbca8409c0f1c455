"""cohortflow: demographic insights over a feed of user-profile messages.

Messages (UTF-8 JSON user records from a broker) are validated, counted per
event-time window and summarised as user counts, gender split and mean ages;
the results append to an insights table that reporting queries read.  The
same DataFrame functions serve batch backfills and Structured Streaming.

Layout:

* ``sources``   - declared-schema readers and writers of tables and folders
* ``functions`` - column expressions (payload decoding, epoch time arithmetic)
* ``operators`` - DataFrame -> DataFrame transformations
* ``plans``     - batch jobs over a folder of tables
* ``streaming`` - Structured Streaming jobs over a message folder
"""

__version__ = "0.1.0"
