$cell::DATE - ((isodow($cell) + 2) % 7)::INTEGER
