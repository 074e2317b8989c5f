-- with: model_statuses
FROM model_statuses
