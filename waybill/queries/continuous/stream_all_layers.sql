-- with: curated_entities
SELECT * EXCLUDE (run, was_allocated) FROM curated_entities WHERE run = 'stream'
