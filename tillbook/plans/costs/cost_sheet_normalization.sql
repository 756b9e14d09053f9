SELECT seq, style, color, style_color, dim, cost, verdict FROM {{cost_rows}}
