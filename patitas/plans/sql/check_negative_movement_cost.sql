-- Movements whose operation cost is negative.
WITH f AS ({{fact_movements_initial}})
SELECT movimiento_key, natural_movimiento_id, tipo_evento, coste_operacion FROM f WHERE coste_operacion < 0
