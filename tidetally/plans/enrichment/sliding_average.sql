SELECT window_end, n, total, avg_value FROM windows
