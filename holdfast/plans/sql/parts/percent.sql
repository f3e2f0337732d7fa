-- The probability $1 as a percentage with one decimal.
({{rounded $1 3}} * 100)::DECIMAL(9, 1)::VARCHAR || '%'
