-- with: job_rows
FROM job_rows WHERE layer = 'cleansed'
