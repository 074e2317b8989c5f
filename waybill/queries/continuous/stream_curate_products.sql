-- with: model_products
FROM model_products
