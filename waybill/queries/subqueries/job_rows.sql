-- Every stored raw and cleansed row, with the job that reads it.
-- with: keyed_messages, jobs
SELECT *, offset_id > watermark AS is_waiting FROM keyed_messages JOIN jobs USING (layer, event_type)
