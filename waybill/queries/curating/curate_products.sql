-- with: products_after_backlog
FROM products_after_backlog
