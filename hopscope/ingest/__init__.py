"""Jobs that ingest captures, dumps and topology documents into a store."""
