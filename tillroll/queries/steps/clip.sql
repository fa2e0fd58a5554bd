-- uses: profit_margin
SELECT row_id, if(abs(profit_margin) > 1, sign(profit_margin), profit_margin) AS margin
FROM profit_margin
