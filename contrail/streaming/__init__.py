"""Structured Streaming jobs over position messages and snapshot documents.

The per-row logic is the same as the batch plans: message decoding, the
route filter, three broadcast lookups and the CO2 columns.  Lookups are
static DataFrames cached for the life of the query; enrichment is stateless
(stream-static joins), so no flight is ever shuffled.  Checkpoints keep
source offsets (and aggregate state where there is one), so a restart
resumes where the last committed batch ended.
"""
