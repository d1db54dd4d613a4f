-- The messages that a load accepts, in their stored types.
WITH records AS MATERIALIZED ${message_records}
SELECT * FROM ${stored_records}
