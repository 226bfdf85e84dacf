-- uses: product_kpis
SELECT * FROM product_kpis
