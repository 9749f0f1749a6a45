strftime(@friday($cell), '%m/%d') || '-' || strftime(@friday($cell) + 6, '%m/%d/%y')
