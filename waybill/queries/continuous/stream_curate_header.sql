-- with: model_headers
FROM model_headers
